"""Seasonal-song jobs: month shares, December songs, their calendar curves and onsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.operators import seasonal
from chartwise.plans.ingest import CLEAN_CHART_SQL, COMPACTED_TRACKS_SQL, clean_chart, compacted_tracks

# ---------------------------------------------------------------- results stated in SQL

TRACK_MONTH_SHARE_SQL = f"""
WITH chart AS ({CLEAN_CHART_SQL}), tr AS ({COMPACTED_TRACKS_SQL}),
w AS (
  SELECT week, track_name, artist, CAST(sum(streams) AS BIGINT) AS streams FROM chart
  WHERE track_id IN (SELECT track_id FROM tr WHERE release_year > 0 AND release_year < 2016)
  GROUP BY week, track_name, artist
),
m AS (
  SELECT week, track_name, artist, CAST(month(week) AS INTEGER) AS month, streams,
    CAST(sum(streams) OVER (PARTITION BY track_name, artist, month(week)) AS BIGINT) AS month_streams,
    CAST(sum(streams) OVER (PARTITION BY track_name, artist) AS BIGINT) AS total
  FROM w
)
SELECT *, 100 * CAST(month_streams AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS percent FROM m
"""

SEASONAL_TRACKS_SQL = f"""
SELECT * FROM (
  WITH s AS ({TRACK_MONTH_SHARE_SQL}),
  q AS (
    SELECT track_name, artist, max(total) AS total, max(percent) AS december_percent FROM s
    WHERE month = 12 AND percent >= 50 GROUP BY track_name, artist
  )
  SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, track_name ASC, artist ASC) AS INTEGER) AS rank,
    track_name, artist, total, december_percent
  FROM q
) WHERE rank <= 20
"""

SEASONAL_ARTISTS_SQL = f"""
WITH s AS ({TRACK_MONTH_SHARE_SQL}),
q AS (
  SELECT track_name, artist, max(month_streams) AS month_streams, max(total) AS total FROM s
  WHERE month = 12 AND percent >= 50 GROUP BY track_name, artist
),
a AS (
  SELECT artist, count(*) AS songs, CAST(sum(month_streams) AS BIGINT) AS december_streams,
    CAST(sum(total) AS BIGINT) AS total
  FROM q GROUP BY artist
)
SELECT CAST(row_number() OVER (ORDER BY december_streams DESC, artist ASC) AS INTEGER) AS rank, * FROM a
"""

SEASONAL_CURVE_SQL = f"""
WITH s AS ({TRACK_MONTH_SHARE_SQL}), t AS ({SEASONAL_TRACKS_SQL})
SELECT track_name, artist, make_date(2020, month(week), day(week)) AS day, avg(CAST(streams AS DOUBLE)) AS streams
FROM s
WHERE track_name IN (SELECT track_name FROM t WHERE rank <= 5) AND month IN (11, 12, 1) AND percent >= 50
GROUP BY track_name, artist, make_date(2020, month(week), day(week))
"""

SEASON_ONSET_SQL = f"""
WITH chart AS ({CLEAN_CHART_SQL}), t AS ({SEASONAL_TRACKS_SQL}),
r AS (
  SELECT c.*, CAST(CASE WHEN month(c.week) >= 7 THEN year(c.week) ELSE year(c.week) - 1 END AS INTEGER) AS season
  FROM chart c JOIN t ON c.track_name = t.track_name AND c.artist = t.artist
),
f AS (SELECT *, min(week) OVER (PARTITION BY track_name, artist, season) AS first_week FROM r)
SELECT track_name, artist, season, first_week, count(DISTINCT country) AS countries
FROM f WHERE week = first_week GROUP BY track_name, artist, season, first_week
"""

# ---------------------------------------------------------------- jobs


def track_month_share(spark: SparkSession, root: str) -> DataFrame:
    return seasonal.track_month_share(clean_chart(spark, root), compacted_tracks(spark, root))


def seasonal_tracks(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return seasonal.seasonal_tracks(track_month_share(spark, root), n=n)


def seasonal_artists(spark: SparkSession, root: str) -> DataFrame:
    """The artists whose songs live off December, by their December streams."""
    return seasonal.seasonal_artists(track_month_share(spark, root))


def seasonal_curve(spark: SparkSession, root: str) -> DataFrame:
    shares = track_month_share(spark, root)
    return seasonal.seasonal_curve(shares, seasonal.seasonal_tracks(shares))


def season_onset(spark: SparkSession, root: str) -> DataFrame:
    chart = clean_chart(spark, root)
    shares = seasonal.track_month_share(chart, compacted_tracks(spark, root))
    return seasonal.season_onset(chart, seasonal.seasonal_tracks(shares))
