"""Collection jobs: discover offered charts, find what is missing, flatten web-API
responses into the metadata tables, export and sample the chart, and run the
whole cycle at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators import compaction, discovery, filters, metadata
from chartwise.plans.ingest import (
    CHART_LANDING_SCAN_SQL,
    CLEAN_CHART_SQL,
    COMPACTED_ARTISTS_SQL,
    COMPACTED_TRACKS_SQL,
    clean_chart,
    compacted_artists,
    compacted_tracks,
    write_chart_tables,
)
from chartwise.session import run_dir, table_dir
from chartwise.sources import tables
from chartwise.sources.csv import read_chart_csv, write_chart_csv
from chartwise.sources.schemas import ARTIST, TRACK
from chartwise.sources.versions import replace_table

# ---------------------------------------------------------------- results stated in SQL

_AUDIO_SQL_TYPES = [
    ("acousticness", "DOUBLE"),
    ("danceability", "DOUBLE"),
    ("energy", "DOUBLE"),
    ("instrumentalness", "DOUBLE"),
    ("liveness", "DOUBLE"),
    ("loudness", "DOUBLE"),
    ("speechiness", "DOUBLE"),
    ("tempo", "DOUBLE"),
    ("valence", "DOUBLE"),
    ("key", "INTEGER"),
    ("mode", "INTEGER"),
    ("time_signature", "INTEGER"),
]

TRACK_RESPONSE_FLATTENING_SQL = f"""
WITH t AS (
  SELECT entity_id, arg_max(body, fetched_at) AS body FROM api_responses
  WHERE kind = 'track' AND status = 200 GROUP BY entity_id
),
f AS (
  SELECT entity_id, arg_max(body, fetched_at) AS body FROM api_responses
  WHERE kind = 'audio_features' AND status = 200 GROUP BY entity_id
),
tj AS (SELECT entity_id, CASE WHEN json_valid(body) THEN body END AS j FROM t),
fj AS (SELECT entity_id, CASE WHEN json_valid(body) THEN json_extract(body, '$[0]') END AS j FROM f)
SELECT tj.entity_id AS track_id,
  json_extract_string(tj.j, '$.artists[0].id') AS artist_id,
  json_extract_string(tj.j, '$.album.name') AS album_name,
  json_extract_string(tj.j, '$.album.release_date') AS release_date,
  CASE WHEN regexp_full_match(substr(json_extract_string(tj.j, '$.album.release_date'), 1, 4), '[0-9]{{4}}')
       THEN CAST(substr(json_extract_string(tj.j, '$.album.release_date'), 1, 4) AS INTEGER) END AS release_year,
  CAST(json_extract(tj.j, '$.duration_ms') AS BIGINT) AS duration_ms,
  CAST(json_extract(tj.j, '$.explicit') AS BOOLEAN) AS explicit,
  CAST(json_extract(tj.j, '$.popularity') AS INTEGER) AS popularity,
  {", ".join(f"CAST(json_extract(fj.j, '$.{name}') AS {typ}) AS {name}" for name, typ in _AUDIO_SQL_TYPES)}
FROM tj LEFT JOIN fj ON tj.entity_id = fj.entity_id
"""

ARTIST_RESPONSE_FLATTENING_SQL = """
WITH a AS (
  SELECT entity_id, arg_max(body, fetched_at) AS body FROM api_responses
  WHERE kind = 'artist' AND status = 200 GROUP BY entity_id
),
j AS (SELECT entity_id, CASE WHEN json_valid(body) THEN body END AS j FROM a),
g AS (SELECT j.*, CAST(json_extract(j, '$.genres') AS VARCHAR[]) AS genres FROM j)
SELECT json_extract_string(j, '$.id') AS artist_id, json_extract_string(j, '$.name') AS name,
  genres[1] AS genre, genres, CAST(json_extract(j, '$.popularity') AS INTEGER) AS artist_popularity,
  CAST(json_extract(j, '$.followers.total') AS BIGINT) AS followers
FROM g
"""

TRACK_METADATA_UPSERT_SQL = f"""
WITH base AS ({COMPACTED_TRACKS_SQL}), upd AS ({TRACK_RESPONSE_FLATTENING_SQL})
SELECT * FROM base WHERE track_id NOT IN (SELECT track_id FROM upd WHERE track_id IS NOT NULL)
UNION ALL SELECT * FROM upd
"""

ARTIST_METADATA_UPSERT_SQL = f"""
WITH base AS ({COMPACTED_ARTISTS_SQL}), upd AS ({ARTIST_RESPONSE_FLATTENING_SQL})
SELECT * FROM base WHERE artist_id NOT IN (SELECT artist_id FROM upd WHERE artist_id IS NOT NULL)
UNION ALL SELECT * FROM upd
"""

_SELECTOR_SQL = """regexp_extract_all(regexp_extract(html,
  '(?s)<div\\b[^>]*\\bdata-type\\s*=\\s*["'']{kind}["''][^>]*>(.*?)</ul>', 1),
  '<li\\b[^>]*?\\bdata-value\\s*=\\s*["'']([^"'']*)["'']', 1)"""

CHART_DISCOVERY_SQL = f"""
WITH c AS (
  SELECT DISTINCT unnest({_SELECTOR_SQL.format(kind="country")}) AS country
  FROM index_pages WHERE contains(url, '/regional?page=')
),
cc AS (SELECT country FROM c WHERE country <> 'global'),
p AS (
  SELECT regexp_extract(url, '/regional/([^/?#]+)/weekly/latest$', 1) AS country, html FROM index_pages
),
v AS (
  SELECT DISTINCT country, unnest({_SELECTOR_SQL.format(kind="date")}) AS period
  FROM p WHERE country <> '' AND country IN (SELECT country FROM cc)
)
SELECT country, period,
  CASE WHEN regexp_full_match(substr(period, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime(substr(period, 1, 10), '%Y-%m-%d') AS DATE) END AS week
FROM v
"""

MISSING_CHARTS_SQL = f"""
WITH o AS ({CHART_DISCOVERY_SQL}), s AS ({CHART_LANDING_SCAN_SQL}),
l AS (
  SELECT country, period, max(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) AS ok,
    max(CASE WHEN status = 'reject' THEN 1 ELSE 0 END) AS rej
  FROM s GROUP BY country, period
)
SELECT o.country, o.period, o.country || '_' || o.period || '.csv' AS file_name,
  CASE WHEN l.rej = 1 THEN 'rejected' ELSE 'absent' END AS reason
FROM o LEFT JOIN l ON o.country = l.country AND o.period = l.period
WHERE coalesce(l.ok, 0) = 0
"""

CHART_CSV_EXPORT_SQL = CLEAN_CHART_SQL

# ---------------------------------------------------------------- jobs


def track_responses(spark: SparkSession, root: str) -> DataFrame:
    """Flattened track and audio-feature responses (not written)."""
    return metadata.flatten_tracks(tables.api_responses(spark, root))


def artist_responses(spark: SparkSession, root: str) -> DataFrame:
    """Flattened artist responses (not written)."""
    return metadata.flatten_artists(tables.api_responses(spark, root))


def _write_json_lines(spark: SparkSession, df: DataFrame, path: str, schema) -> DataFrame:
    df.write.mode("overwrite").json(path)
    return spark.read.schema(schema).json(path)


def track_response_flattening(spark: SparkSession, root: str) -> DataFrame:
    """Write flattened track responses as JSON Lines and return them read back."""
    path = os.path.join(run_dir(spark, "track_responses"), "tracks")
    return _write_json_lines(spark, track_responses(spark, root), path, TRACK)


def artist_response_flattening(spark: SparkSession, root: str) -> DataFrame:
    """Write flattened artist responses as JSON Lines and return them read back."""
    path = os.path.join(run_dir(spark, "artist_responses"), "artists")
    return _write_json_lines(spark, artist_responses(spark, root), path, ARTIST)


def merged_tracks(spark: SparkSession, root: str) -> DataFrame:
    return metadata.upsert(compacted_tracks(spark, root), track_responses(spark, root), "track_id")


def merged_artists(spark: SparkSession, root: str) -> DataFrame:
    return metadata.upsert(compacted_artists(spark, root), artist_responses(spark, root), "artist_id")


def upsert_metadata(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Replace the merged tracks and artists tables under ``out_dir``; return both as written.

    Both merges start from the compacted landed files, so running the job again
    gives the same tables.
    """
    tracks = replace_table(merged_tracks(spark, root), os.path.join(out_dir, "tracks"))
    return tracks, replace_table(merged_artists(spark, root), os.path.join(out_dir, "artists"))


def track_metadata_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge flattened responses into the metadata tables by id; return the tracks table."""
    return upsert_metadata(spark, root, table_dir(spark, "merged_metadata"))[0]


def chart_discovery(spark: SparkSession, root: str) -> DataFrame:
    return discovery.chart_discovery(tables.index_pages(spark, root))


def missing_charts(spark: SparkSession, root: str) -> DataFrame:
    scan = compaction.landing_scan(tables.chart_rows(spark, root))
    return discovery.missing_charts(chart_discovery(spark, root), scan)


def chart_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean chart as headed CSV files and return them read back."""
    path = os.path.join(run_dir(spark, "chart_csv"), "chart")
    write_chart_csv(clean_chart(spark, root), path)
    return read_chart_csv(spark, path)


def chart_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """A Bernoulli sample of the clean chart: each row kept with probability ``fraction``."""
    return filters.sample_rows(clean_chart(spark, root), fraction, seed)


def full_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the collection cycle and return one row per written table with its row count.

    Steps: list offered charts and those still missing, compact the landed
    charts (with quarantine), list metadata gaps, flatten responses and rebuild
    the merged metadata tables. Each table lands under ``out_dir``.
    """
    out = out_dir or table_dir(spark, "full_refresh")
    written: dict[str, DataFrame] = {}

    for name, table in (("offered_charts", chart_discovery(spark, root)), ("missing_charts", missing_charts(spark, root))):
        written[name] = replace_table(table, os.path.join(out, name))
    written["chart"], written["rejects"] = write_chart_tables(tables.chart_rows(spark, root), out)
    gaps = metadata.missing_entities(written["chart"], compacted_tracks(spark, root), compacted_artists(spark, root))
    written["metadata_gaps"] = replace_table(gaps, os.path.join(out, "metadata_gaps"))
    written["tracks"], written["artists"] = upsert_metadata(spark, root, out)

    labels = {"rejects": "chart_rejects"}
    counts = [
        table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(labels.get(name, name)).alias("table"), F.lit(os.path.join(out, name)).alias("path"), "rows"
        )
        for name, table in written.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
