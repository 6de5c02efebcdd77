"""Ingest jobs: landed chart and metadata files to clean Parquet tables.

Each job takes ``(spark, root)`` where ``root`` holds the landed tables. Jobs
that produce a table replace it at its stable place in the shared checkpoint
location (see ``sources.versions``) and return the table read back, so the
caller sees exactly what was stored. The ``*_SQL`` constants state the same results in
plain SQL over the landed tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators import compaction as ops
from chartwise.operators.metadata import missing_entities
from chartwise.session import run_dir, table_dir
from chartwise.sources import tables
from chartwise.sources.schemas import CHART
from chartwise.sources.versions import current_table, replace_table

# ---------------------------------------------------------------- results stated in SQL

# Latest delivery of each file, distinct rows, typed columns and reject reason.
FLAGGED_CHART_SQL = """
WITH _dedup AS (SELECT DISTINCT * FROM chart_rows),
_latest AS (
  SELECT * FROM _dedup
  QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)
),
_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS _week,
    CASE WHEN regexp_full_match(position, '[0-9]+') THEN try_cast(position AS INTEGER) END AS _pos,
    CASE WHEN regexp_full_match(streams, '[0-9]+') THEN try_cast(streams AS BIGINT) END AS _streams
  FROM _latest
),
_reasoned AS (
  SELECT *,
    CASE WHEN country IS NULL OR length(country) <> 2 THEN 'not_country'
         WHEN _pos IS NULL OR _week IS NULL THEN 'bad_position'
         WHEN coalesce(track_name, '') = '' OR coalesce(artist, '') = '' THEN 'blank_name'
    END AS _reason0
  FROM _typed
)
SELECT *,
  CASE WHEN _reason0 IS NULL AND row_number() OVER (
         PARTITION BY country, _week, _pos, (_reason0 IS NULL)
         ORDER BY landed_at DESC, _streams DESC NULLS LAST, track_id ASC NULLS LAST,
                  track_name, artist, url ASC NULLS LAST, position, file_name) > 1
       THEN 'duplicate_position' ELSE _reason0 END AS reason
FROM _reasoned
"""

CLEAN_CHART_SQL = f"""
SELECT country, _week AS week, _pos AS position, artist, track_name, track_id, _streams AS streams
FROM ({FLAGGED_CHART_SQL}) WHERE reason IS NULL
"""

CHART_REJECTS_SQL = f"""
SELECT file_name, landed_at, position, country, track_id, reason
FROM ({FLAGGED_CHART_SQL}) WHERE reason IS NOT NULL
"""

CHART_LANDING_SCAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM chart_rows),
per_delivery AS (
  SELECT file_name, landed_at, count(*) AS rows,
         count(*) FILTER (WHERE regexp_full_match(position, '[0-9]+')) AS usable
  FROM d GROUP BY file_name, landed_at
),
per_file AS (
  SELECT file_name, max(landed_at) AS landed_at, CAST(count(*) AS INTEGER) AS deliveries,
         arg_max(rows, landed_at) AS rows, arg_max(usable, landed_at) AS usable
  FROM per_delivery GROUP BY file_name
),
named AS (
  SELECT *, split_part(file_name, '_', 1) AS country,
    CASE WHEN strpos(file_name, '_') > 0
         THEN regexp_replace(substr(file_name, strpos(file_name, '_') + 1), '\\.csv$', '') END AS period
  FROM per_file
)
SELECT file_name, country, period,
  CASE WHEN regexp_full_match(substr(period, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(substr(period, 1, 10), '%Y-%m-%d') AS DATE) END AS week,
  landed_at, deliveries, CAST(rows AS BIGINT) AS rows, CAST(usable AS BIGINT) AS usable,
  CASE WHEN usable > 0 THEN 'ok' ELSE 'reject' END AS status
FROM named
"""

_TRACK_RENAMED_SQL = """
SELECT DISTINCT item_id AS track_id, track_artist_id AS artist_id, album_name,
  album_release_date AS release_date, album_release_year AS release_year,
  track_duration_ms AS duration_ms, track_explict AS explicit, track_popularity AS popularity,
  acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness,
  tempo, valence, key, mode, time_signature
FROM tracks
"""

COMPACTED_TRACKS_SQL = f"""
SELECT * FROM ({_TRACK_RENAMED_SQL})
QUALIFY row_number() OVER (
  PARTITION BY track_id
  ORDER BY popularity DESC NULLS LAST, artist_id NULLS LAST, album_name NULLS LAST,
    release_date NULLS LAST, release_year NULLS LAST, duration_ms NULLS LAST, explicit NULLS LAST,
    acousticness NULLS LAST, danceability NULLS LAST, energy NULLS LAST,
    instrumentalness NULLS LAST, liveness NULLS LAST, loudness NULLS LAST,
    speechiness NULLS LAST, tempo NULLS LAST, valence NULLS LAST, key NULLS LAST,
    mode NULLS LAST, time_signature NULLS LAST) = 1
"""

COMPACTED_ARTISTS_SQL = """
SELECT * FROM (
  SELECT DISTINCT id AS artist_id, name,
    CASE WHEN genre IS NULL OR genre = '[]' OR genre = '' THEN NULL ELSE genre END AS genre,
    genres, popularity AS artist_popularity, followers
  FROM artists
)
QUALIFY row_number() OVER (
  PARTITION BY artist_id
  ORDER BY artist_popularity DESC NULLS LAST, name NULLS LAST, genre NULLS LAST,
    to_json(genres) NULLS LAST, followers NULLS LAST) = 1
"""

CHART_TRACK_WORKLIST_SQL = f"""
SELECT DISTINCT track_id FROM ({CLEAN_CHART_SQL}) WHERE track_id IS NOT NULL
"""

METADATA_GAP_REPORT_SQL = f"""
SELECT DISTINCT 'track' AS kind, c.track_id AS id
FROM ({CLEAN_CHART_SQL}) c
WHERE c.track_id IS NOT NULL
  AND c.track_id NOT IN (SELECT track_id FROM ({COMPACTED_TRACKS_SQL}) WHERE track_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'artist' AS kind, t.artist_id AS id
FROM ({COMPACTED_TRACKS_SQL}) t
WHERE t.artist_id IS NOT NULL
  AND t.artist_id NOT IN (SELECT artist_id FROM ({COMPACTED_ARTISTS_SQL}) WHERE artist_id IS NOT NULL)
"""

# ---------------------------------------------------------------- jobs


def clean_chart(
    spark: SparkSession,
    root: str,
    countries: list[str] | None = None,
    weeks: tuple[str | None, str | None] | None = None,
) -> DataFrame:
    """The clean chart computed from the landed rows under ``root`` (not written),
    optionally only for some countries or weeks."""
    return ops.clean_chart(tables.chart_rows(spark, root), countries, weeks)


def write_chart_tables(raw: DataFrame, out_dir: str, files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the clean chart and its quarantine under ``out_dir``; return both as written.

    The chart is range-partitioned and sorted by country and week, so Parquet
    row-group statistics let later country or date filters skip most files.
    """
    ranges = [files] if files else []
    chart = ops.clean_chart(raw).repartitionByRange(*ranges, "country", "week")
    written = replace_table(chart.sortWithinPartitions("country", "week", "position"), os.path.join(out_dir, "chart"))
    return written, replace_table(ops.chart_rejects(raw), os.path.join(out_dir, "rejects"))


def compact_charts(spark: SparkSession, root: str, out_dir: str, files: int | None = None) -> DataFrame:
    """Compact the landed chart rows under ``root`` into the table ``out_dir``/chart (replacing it).

    Rejected rows go to the table ``out_dir``/rejects. Returns the written chart.
    """
    return write_chart_tables(tables.chart_rows(spark, root), out_dir, files)[0]


def read_compacted_chart(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest chart table written by ``compact_charts`` under ``out_dir``."""
    return current_table(spark, os.path.join(out_dir, "chart"), CHART)


def chart_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact landed chart rows to the clean chart table, replacing its previous version."""
    return compact_charts(spark, root, table_dir(spark, "compacted"))


def chart_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the rejected rows of the latest deliveries and return them."""
    return replace_table(ops.chart_rejects(tables.chart_rows(spark, root)), table_dir(spark, "chart_rejects"))


def chart_landing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Report every landed chart file with its latest delivery and status."""
    return ops.landing_scan(tables.chart_rows(spark, root))


def compacted_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The compacted tracks table computed from the landed track files (not written)."""
    return ops.compact_tracks(tables.landed_tracks(spark, root))


def compacted_artists(spark: SparkSession, root: str) -> DataFrame:
    """The compacted artists table computed from the landed artist files (not written)."""
    return ops.compact_artists(tables.landed_artists(spark, root))


def compact_metadata(
    spark: SparkSession, root: str, out_dir: str, files: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Replace the compacted tracks and artists tables under ``out_dir``,
    optionally as ``files`` files each; return both as written."""
    tracks, artists = (
        replace_table(table.repartition(files) if files else table, os.path.join(out_dir, name))
        for name, table in (("tracks", compacted_tracks(spark, root)), ("artists", compacted_artists(spark, root)))
    )
    return tracks, artists


def track_metadata_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Replace the typed tracks table, one row per track, and return it."""
    return replace_table(compacted_tracks(spark, root), table_dir(spark, "tracks"))


def artist_metadata_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Replace the typed artists table, one row per artist, and return it."""
    return replace_table(compacted_artists(spark, root), table_dir(spark, "artists"))


def chart_track_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct charted track ids as a headed one-column CSV; return them."""
    out = run_dir(spark, "track_worklist")
    ids = clean_chart(spark, root).select("track_id").where(F.col("track_id").isNotNull()).distinct()
    ids.write.mode("overwrite").option("header", True).option("escape", '"').csv(out)
    return (
        spark.read.schema("track_id string")
        .option("header", True)
        .option("escape", '"')
        .csv(out)
    )


def metadata_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Charted tracks without track metadata and referenced artists without artist metadata."""
    return missing_entities(
        clean_chart(spark, root), compacted_tracks(spark, root), compacted_artists(spark, root)
    )
