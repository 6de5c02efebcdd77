"""Declared schemas of the landed inputs and the curated tables.

Every reader passes one of these, so no job pays for schema inference and a
file with an unexpected shape yields NULLs instead of a different table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per line of a landed chart file; every CSV field stays text.
LANDED_CHART = _struct(
    ("position", StringType()),
    ("track_name", StringType()),
    ("artist", StringType()),
    ("streams", StringType()),
    ("url", StringType()),
    ("track_id", StringType()),
    ("country", StringType()),
    ("date", StringType()),
    ("file_name", StringType()),
    ("landed_at", TimestampType()),
)

# The fields of a chart CSV file as downloaded (no landing columns).
CHART_CSV_FIELDS = ["position", "track_name", "artist", "streams", "url", "track_id", "country", "date"]

# One flattened track metadata file per row, with the field names of the files.
LANDED_TRACK = _struct(
    ("item_id", StringType()),
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("key", IntegerType()),
    ("loudness", DoubleType()),
    ("mode", IntegerType()),
    ("speechiness", DoubleType()),
    ("acousticness", DoubleType()),
    ("instrumentalness", DoubleType()),
    ("liveness", DoubleType()),
    ("valence", DoubleType()),
    ("tempo", DoubleType()),
    ("time_signature", IntegerType()),
    ("album_name", StringType()),
    ("album_release_date", StringType()),
    ("album_release_year", IntegerType()),
    ("track_duration_ms", LongType()),
    ("track_explict", BooleanType()),
    ("track_popularity", IntegerType()),
    ("track_artist_id", StringType()),
)

# One artist metadata file per row.
LANDED_ARTIST = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("genre", StringType()),
    ("genres", ArrayType(StringType())),
    ("popularity", IntegerType()),
    ("followers", LongType()),
)

API_RESPONSE = _struct(
    ("entity_id", StringType()),
    ("kind", StringType()),
    ("status", IntegerType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

INDEX_PAGE = _struct(
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("html", StringType()),
)

COUNTRY = _struct(
    ("country_code", StringType()),
    ("country_name", StringType()),
    ("continent", StringType()),
)

BORDER_VERTEX = _struct(
    ("country_code", StringType()),
    ("polygon", IntegerType()),
    ("ring", IntegerType()),
    ("seq", IntegerType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
)

USER_COUNT = _struct(
    ("date", DateType()),
    ("mau", DoubleType()),
    ("mau_premium", DoubleType()),
)

# Curated tables.
CHART = _struct(
    ("country", StringType()),
    ("week", DateType()),
    ("position", IntegerType()),
    ("artist", StringType()),
    ("track_name", StringType()),
    ("track_id", StringType()),
    ("streams", LongType()),
)

# Audio fields in the order the stream-weighted profile uses them.
FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
    "key",
    "mode",
]

# All twelve audio fields carried by a track (the profile's eleven plus time_signature).
AUDIO_FIELDS = FEATURES + ["time_signature"]

TRACK = _struct(
    ("track_id", StringType()),
    ("artist_id", StringType()),
    ("album_name", StringType()),
    ("release_date", StringType()),
    ("release_year", IntegerType()),
    ("duration_ms", LongType()),
    ("explicit", BooleanType()),
    ("popularity", IntegerType()),
    ("acousticness", DoubleType()),
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("instrumentalness", DoubleType()),
    ("liveness", DoubleType()),
    ("loudness", DoubleType()),
    ("speechiness", DoubleType()),
    ("tempo", DoubleType()),
    ("valence", DoubleType()),
    ("key", IntegerType()),
    ("mode", IntegerType()),
    ("time_signature", IntegerType()),
)

ARTIST = _struct(
    ("artist_id", StringType()),
    ("name", StringType()),
    ("genre", StringType()),
    ("genres", ArrayType(StringType())),
    ("artist_popularity", IntegerType()),
    ("followers", LongType()),
)

TRACK_COLUMNS = [f.name for f in TRACK.fields]
ARTIST_COLUMNS = [f.name for f in ARTIST.fields]
CHART_COLUMNS = [f.name for f in CHART.fields]
