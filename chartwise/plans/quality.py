"""Quality and breadth reports as runnable jobs, with their results stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.operators import compaction, quality
from chartwise.plans.ingest import CHART_REJECTS_SQL, CLEAN_CHART_SQL, clean_chart
from chartwise.sources import tables

REJECT_SUMMARY_SQL = f"""
WITH r AS ({CHART_REJECTS_SQL})
SELECT reason, split_part(file_name, '_', 1) AS country, count(*) AS rows, count(DISTINCT file_name) AS files
FROM r GROUP BY reason, split_part(file_name, '_', 1)
"""

CHART_DEPTH_SQL = f"""
WITH c AS ({CLEAN_CHART_SQL})
SELECT country, week, count(*) AS rows, max(position) AS max_position,
  CAST(max(position) - count(*) AS BIGINT) AS missing_positions
FROM c GROUP BY country, week
"""

ARTIST_CATALOG_REACH_SQL = f"""
WITH c AS ({CLEAN_CHART_SQL})
SELECT artist, count(DISTINCT track_id) AS tracks, count(DISTINCT country) AS countries,
  count(DISTINCT week) AS weeks, CAST(sum(streams) AS BIGINT) AS streams
FROM c GROUP BY artist
"""


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.reject_summary(compaction.chart_rejects(tables.chart_rows(spark, root)))


def chart_depth(spark: SparkSession, root: str) -> DataFrame:
    return quality.chart_depth(clean_chart(spark, root))


def artist_catalog_reach(spark: SparkSession, root: str) -> DataFrame:
    return quality.artist_catalog_reach(clean_chart(spark, root))


ARTIST_COUNTRY_DEBUTS_SQL = f"""
WITH c AS ({CLEAN_CHART_SQL})
SELECT artist, country, min(week) AS first_week, arg_min(position, (week, position)) AS first_position
FROM c GROUP BY artist, country
"""

WEEKLY_TURNOVER_SQL = f"""
WITH c AS ({CLEAN_CHART_SQL}),
prev AS (SELECT DISTINCT country, track_id, week + INTERVAL 7 DAY AS week FROM c WHERE track_id IS NOT NULL),
f AS (
  SELECT c.country, c.week, p.track_id IS NOT NULL AS seen
  FROM c LEFT JOIN prev p ON c.country = p.country AND c.track_id = p.track_id AND c.week = CAST(p.week AS DATE)
)
SELECT country, week, count(*) AS positions, count(*) FILTER (WHERE NOT seen) AS new_positions,
  100.0::DOUBLE * count(*) FILTER (WHERE NOT seen) / count(*) AS new_percent
FROM f GROUP BY country, week
"""


ARTIST_MARKET_SPREAD_SQL = f"""
WITH d AS ({ARTIST_COUNTRY_DEBUTS_SQL})
SELECT artist, country, first_week,
  CAST(row_number() OVER (PARTITION BY artist ORDER BY first_week, country) AS INTEGER) AS market_order,
  CAST(first_week - lag(first_week) OVER (PARTITION BY artist ORDER BY first_week, country) AS INTEGER)
    AS days_since_previous
FROM d
"""


TRACK_LONGEVITY_SQL = f"""
WITH c AS ({CLEAN_CHART_SQL}),
w AS (SELECT DISTINCT track_id, country, week FROM c WHERE track_id IS NOT NULL),
i AS (
  SELECT track_id, country, week,
    CAST(floor((week - DATE '2000-01-07') / 7) AS BIGINT)
      - row_number() OVER (PARTITION BY track_id, country ORDER BY week) AS run
  FROM w
),
r AS (SELECT track_id, country, run, min(week) AS start, count(*) AS length FROM i GROUP BY 1, 2, 3)
SELECT track_id, country, min(start) AS debut_week, CAST(sum(length) AS BIGINT) AS weeks,
  max(length) AS longest_run
FROM r GROUP BY track_id, country
"""


def track_longevity(spark: SparkSession, root: str) -> DataFrame:
    return quality.track_longevity(clean_chart(spark, root))


def artist_market_spread(spark: SparkSession, root: str) -> DataFrame:
    return quality.artist_market_spread(clean_chart(spark, root))


def artist_country_debuts(spark: SparkSession, root: str) -> DataFrame:
    return quality.artist_country_debuts(clean_chart(spark, root))


def weekly_turnover(spark: SparkSession, root: str) -> DataFrame:
    return quality.weekly_turnover(clean_chart(spark, root))
