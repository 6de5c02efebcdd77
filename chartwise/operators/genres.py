"""Genre analyses: families, shares, trends, niche rankings and the studied set.

A chart row's genre is the first genre of the first credited artist of its
track. The two metadata tables are joined to each other first (both are one
row per id), so the chart meets a single track-to-genre table in one join;
AQE turns it into a broadcast when that table is small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.text import NICHE_FAMILIES, POLISH_KEEP, genre_family
from chartwise.operators.common import percent, top_n
from chartwise.operators.filters import filter_min_share

# Families studied for audio profiles in addition to the twenty with most tracks.
STUDIED_FAMILIES = (
    "metal",
    "jazz",
    "alternative",
    "poezja spiewana",
    "disco polo",
    "polish alternative",
    "polish alternative rap",
    "polish alternative rock",
    "polish electronica",
    "classical",
)

# Attributes of a track compared across genre families, in long form.
GENRE_ATTRIBUTES = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "mode",
    "speechiness",
    "tempo",
    "valence",
    "release_year",
    "duration_ms",
    "explicit",
    "popularity",
)


def track_genres(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Tracks with the genre of their artist, for tracks whose artist has one."""
    return tracks.join(
        artists.select("artist_id", "genre").where(F.col("genre").isNotNull()), "artist_id", "inner"
    )


def genre_families(artists: DataFrame) -> DataFrame:
    """Every distinct non-NULL genre with its family and its Polish-variant family."""
    genres = artists.select("genre").where(F.col("genre").isNotNull()).distinct()
    return genres.select(
        "genre",
        genre_family("genre").alias("family"),
        genre_family("genre", keep=POLISH_KEEP).alias("family_pl"),
    )


def genre_artist_weekly(
    chart: DataFrame, tracks: DataFrame, artists: DataFrame, country: str | None = None
) -> DataFrame:
    """Streams per week, raw genre and artist display text."""
    rows = chart if country is None else chart.where(F.col("country") == country)
    genres = track_genres(tracks.select("track_id", "artist_id"), artists).select("track_id", "genre")
    return (
        rows.join(genres, "track_id", "inner")
        .groupBy("week", "genre", "artist")
        .agg(F.sum("streams").alias("streams"))
    )


def genre_share(genre_weekly: DataFrame, keep: Sequence[str] = (), above: float = 0.5) -> DataFrame:
    """All-time streams and percent per family; families at or below ``above`` percent drop."""
    per = genre_weekly.groupBy(genre_family("genre", keep).alias("family")).agg(
        F.sum("streams").alias("streams")
    )
    total = per.agg(F.sum("streams")).scalar()
    shares = per.select("family", "streams", percent(F.col("streams"), total).alias("percent"))
    return filter_min_share(shares, above)


def genre_share_trend(
    genre_weekly: DataFrame, keep: Sequence[str] = (), families: Sequence[str] | None = None
) -> DataFrame:
    """Each family's percent of a week's known-genre streams.

    ``families`` keeps only those families, after the percent is taken, so
    the filter does not change the denominator.
    """
    per = genre_weekly.groupBy("week", genre_family("genre", keep).alias("family")).agg(
        F.sum("streams").alias("streams")
    )
    w = Window.partitionBy("week")  # the families of one week
    trend = per.select(
        "week", "family", "streams", percent(F.col("streams"), F.sum("streams").over(w)).alias("percent")
    )
    return trend if families is None else trend.where(F.col("family").isin(list(families)))


def genre_artist_totals(genre_weekly: DataFrame, families: Sequence[str] = NICHE_FAMILIES) -> DataFrame:
    """Every artist's all-time streams within the chosen families."""
    fam = genre_family("genre")
    return (
        genre_weekly.where(fam.isin(list(families)))
        .groupBy(fam.alias("family"), "artist")
        .agg(F.sum("streams").alias("streams"))
    )


def top_artists_by_genre(totals: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("streams").desc_nulls_last(), F.col("artist").asc()]
    return top_n(totals, n, order, by=("family",)).select("family", "rank", "artist", "streams")


def genre_chart_entries(
    chart: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    genre: str = "polish alternative",
    country: str = "pl",
    start: str | None = "2021-01-01",
) -> DataFrame:
    """Chart rows of one exact raw genre in one country from ``start`` on."""
    rows = chart.where(F.col("country") == country)
    if start is not None:
        rows = rows.where(F.col("week") >= F.lit(start).cast("date"))
    genres = track_genres(tracks.select("track_id", "artist_id"), artists).where(F.col("genre") == genre)
    return rows.join(genres.select("track_id"), "track_id", "left_semi").select(
        "week", "position", "artist", "track_name", "streams"
    )


def charted_track_genres(chart: DataFrame, tracks: DataFrame, artists: DataFrame, min_year: int = 1900) -> DataFrame:
    """Each distinct charted track once, with its metadata, genre and Polish-variant family.

    Tracks with no genre or a release year before ``min_year`` (0 = unknown) are left out.
    """
    ids = chart.select("track_id").where(F.col("track_id").isNotNull()).distinct()
    known = tracks.where(F.col("release_year") >= min_year)
    return (
        track_genres(known, artists)
        .join(ids, "track_id", "left_semi")
        .withColumn("family", genre_family("genre", keep=POLISH_KEEP))
    )


def top_genres_by_tracks(charted: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` families with most distinct charted tracks."""
    per = charted.groupBy("family").agg(F.count_distinct("track_id").alias("tracks"))
    return top_n(per, n, [F.col("tracks").desc(), F.col("family").asc()]).select("rank", "family", "tracks")


def select_genres(top: DataFrame, extra: Sequence[str] = STUDIED_FAMILIES) -> DataFrame:
    """The studied families: the top families plus a fixed list, flagged ``in_top``."""
    spark = top.sparkSession
    listed = spark.createDataFrame([(f,) for f in extra], "family string")
    return (
        top.select("family", F.lit(True).alias("in_top"))
        .unionByName(listed.select("family", F.lit(False).alias("in_top")))
        .groupBy("family")
        .agg(F.max("in_top").alias("in_top"))
    )


def genre_features_long(charted: DataFrame, selected: DataFrame) -> DataFrame:
    """Each selected track's attributes in long form: one row per track and attribute."""
    kept = charted.join(selected.select("family"), "family", "left_semi")
    pairs = []
    for name in GENRE_ATTRIBUTES:
        value = f"CAST({name} AS DOUBLE)"
        if name == "explicit":
            value = "CASE WHEN explicit THEN 1.0D WHEN NOT explicit THEN 0.0D END"
        pairs.append(f"struct('{name}' AS attribute, {value} AS value)")
    return kept.selectExpr("track_id", "genre", "family", f"explode(array({', '.join(pairs)})) AS _kv").selectExpr(
        "track_id", "genre", "family", "_kv.attribute", "_kv.value"
    )
