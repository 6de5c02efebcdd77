"""Chart analyses as runnable jobs: streams over time, rankings, concentration, lifecycles.

Every job takes ``(spark, root)``, computes the clean chart from the landed
rows under ``root`` and returns a DataFrame. ``*_SQL`` constants state the
same results in plain SQL over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.operators import concentration, lifecycle, overlap, rankings, trends
from chartwise.plans.ingest import CLEAN_CHART_SQL, COMPACTED_TRACKS_SQL, clean_chart, compacted_tracks
from chartwise.session import materialize
from chartwise.sources import tables

# ---------------------------------------------------------------- results stated in SQL

CHART_CTE = f"chart AS ({CLEAN_CHART_SQL})"


def _keep_ranks(sql: str, n: int) -> str:
    """Keep the first ``n`` ranks of a query that numbers its rows in ``rank``."""
    return f"SELECT * FROM ({sql}) WHERE rank <= {n}"


TRACKS_CTE = f"tr AS ({COMPACTED_TRACKS_SQL})"

WEEKLY_STREAMS_SQL = f"""
WITH {CHART_CTE}
SELECT week, CAST(sum(streams) AS BIGINT) AS streams FROM chart GROUP BY week
"""

COUNTRY_WEEKLY_STREAMS_SQL = f"""
WITH {CHART_CTE}
SELECT week, country, CAST(sum(streams) AS BIGINT) AS streams FROM chart GROUP BY week, country
"""

CONTINENT_WEEKLY_STREAMS_SQL = f"""
WITH {CHART_CTE}
SELECT c.week, k.continent, CAST(sum(c.streams) AS BIGINT) AS streams
FROM chart c LEFT JOIN countries k ON upper(c.country) = upper(k.country_code)
GROUP BY c.week, k.continent
"""

USER_METRICS_SQL = """
SELECT date, 1000000.0::DOUBLE * mau AS mau, 1000000.0::DOUBLE * mau_premium AS mau_premium,
  CASE WHEN 1000000.0::DOUBLE * mau <> 0
       THEN 100 * (1000000.0::DOUBLE * mau_premium) / (1000000.0::DOUBLE * mau) END AS premium_percent
FROM user_counts WHERE date >= DATE '2016-12-23'
"""

STREAMS_VS_USERS_SQL = f"""
WITH w AS ({WEEKLY_STREAMS_SQL}), u AS ({USER_METRICS_SQL})
SELECT w.week, w.streams, u.date AS quarter_date, u.mau, u.mau_premium, u.premium_percent
FROM w ASOF LEFT JOIN u ON w.week >= u.date
"""

ARTIST_COUNTRY_STREAMS_SQL = f"""
WITH {CHART_CTE}
SELECT artist, country, CAST(sum(streams) AS BIGINT) AS streams FROM chart GROUP BY artist, country
"""


def _top_artists_sql(where: str, n: int) -> str:
    return _keep_ranks(f"""
WITH {CHART_CTE},
s AS (SELECT artist, CAST(sum(streams) AS BIGINT) AS streams FROM chart {where} GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY streams DESC NULLS LAST, artist ASC) AS INTEGER) AS rank, artist, streams
FROM s
""", n)


TOP_ARTISTS_SQL = _top_artists_sql("", 20)
TOP_ARTISTS_IN_COUNTRY_SQL = _top_artists_sql("WHERE country = 'pl'", 20)

TOP_ARTISTS_BY_CONTINENT_SQL = _keep_ranks(f"""
WITH {CHART_CTE},
s AS (
  SELECT k.continent, c.artist, CAST(sum(c.streams) AS BIGINT) AS streams
  FROM chart c JOIN countries k ON upper(c.country) = upper(k.country_code)
  WHERE k.continent IS NOT NULL
  GROUP BY k.continent, c.artist
)
SELECT continent,
  CAST(row_number() OVER (PARTITION BY continent ORDER BY streams DESC NULLS LAST, artist ASC) AS INTEGER) AS rank,
  artist, streams
FROM s """, 10)

GLOBAL_LOCAL_OVERLAP_SQL = f"""
SELECT g.artist, g.rank AS global_rank, g.streams AS global_streams, l.rank AS local_rank, l.streams AS local_streams
FROM ({TOP_ARTISTS_SQL}) g JOIN ({TOP_ARTISTS_IN_COUNTRY_SQL}) l ON g.artist = l.artist
"""

ARTIST_ROYALTIES_SQL = f"""
WITH {CHART_CTE},
s AS (SELECT artist, CAST(sum(streams) AS BIGINT) AS streams FROM chart GROUP BY artist),
g AS (SELECT artist, streams, CAST(CAST(streams AS DECIMAL(38,0)) * 0.00437 AS DECIMAL(38,5)) AS gross FROM s)
SELECT artist, streams, gross, CAST(gross * 0.70 AS DECIMAL(38,6)) AS publisher,
  CAST(gross * 0.30 AS DECIMAL(38,6)) AS artist_share
FROM g
"""

NUMBER_ONE_REACH_SQL = f"""
WITH {CHART_CTE}
SELECT week, country, artist, CAST(count(*) OVER (PARTITION BY week, artist) AS INTEGER) AS reach
FROM chart WHERE position = 1
"""

NUMBER_ONE_SCORE_SQL = _keep_ranks(f"""
WITH r AS ({NUMBER_ONE_REACH_SQL}),
n AS (SELECT count(*) AS n FROM r),
s AS (
  SELECT artist, count(*) AS number_ones, sum(CAST(reach AS DOUBLE)) / (SELECT n FROM n) AS score,
    count(*) / CAST((SELECT n FROM n) AS DOUBLE) AS share
  FROM r GROUP BY artist
)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, artist ASC) AS INTEGER) AS rank,
  artist, number_ones, score, share
FROM s """, 20)

TOP_NUMBER_ONES_BY_CONTINENT_SQL = _keep_ranks(f"""
WITH r AS ({NUMBER_ONE_REACH_SQL}),
n AS (SELECT count(*) AS n FROM r),
s AS (
  SELECT k.continent, r.artist, count(*) AS number_ones, sum(CAST(r.reach AS DOUBLE)) / (SELECT n FROM n) AS score
  FROM r JOIN countries k ON upper(r.country) = upper(k.country_code)
  WHERE k.continent IS NOT NULL
  GROUP BY k.continent, r.artist
)
SELECT continent,
  CAST(row_number() OVER (PARTITION BY continent ORDER BY score DESC NULLS LAST, artist ASC) AS INTEGER) AS rank,
  artist, number_ones, score
FROM s """, 10)

NUMBER_ONE_SHARE_SQL = _keep_ranks(f"""
WITH {CHART_CTE},
o AS (SELECT * FROM chart WHERE position = 1 AND country = 'pl'),
s AS (SELECT artist, count(*) AS weeks FROM o GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY weeks DESC, artist ASC) AS INTEGER) AS rank, artist, weeks,
  100 * CAST(weeks AS DOUBLE) / (SELECT count(*) FROM o) AS percent
FROM s """, 20)

ARTIST_WEEKLY_SHARE_SQL = f"""
WITH {CHART_CTE},
s AS (SELECT week, artist, CAST(sum(streams) AS BIGINT) AS streams FROM chart WHERE country = 'pl' GROUP BY week, artist)
SELECT week, artist, streams,
  100 * CAST(streams AS DOUBLE) / NULLIF(CAST(sum(streams) OVER (PARTITION BY week) AS DOUBLE), 0) AS percent
FROM s
"""

WEEKLY_LEADERS_SQL = f"""
WITH s AS ({ARTIST_WEEKLY_SHARE_SQL})
SELECT artist, count(*) AS weeks_led FROM s
WHERE streams = (SELECT max(streams) FROM s s2 WHERE s2.week = s.week)
GROUP BY artist
"""

LEADER_HISTORY_SQL = _keep_ranks(f"""
WITH {CHART_CTE},
l AS ({WEEKLY_LEADERS_SQL}),
t AS (SELECT artist, CAST(sum(streams) AS BIGINT) AS streams FROM chart WHERE country = 'pl' GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY l.weeks_led DESC, l.artist ASC) AS INTEGER) AS rank,
  l.artist, l.weeks_led, t.streams
FROM l LEFT JOIN t ON l.artist = t.artist
""", 20)

LEADER_WEEKLY_SERIES_SQL = f"""
WITH s AS ({ARTIST_WEEKLY_SHARE_SQL}), h AS ({LEADER_HISTORY_SQL})
SELECT s.week, s.artist, s.streams, s.percent FROM s WHERE s.artist IN (SELECT artist FROM h WHERE rank <= 10)
"""

CHART_POINTS_SQL = f"""
WITH {CHART_CTE}
SELECT country, CAST(year(week) AS INTEGER) AS year, artist, track_name,
  CAST(sum(201 - position) AS BIGINT) AS points
FROM chart GROUP BY country, year(week), artist, track_name
"""

TOP_ARTISTS_BY_POINTS_SQL = _keep_ranks(f"""
WITH p AS ({CHART_POINTS_SQL}),
s AS (SELECT year, artist, CAST(sum(points) AS BIGINT) AS points FROM p GROUP BY year, artist)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY points DESC, artist ASC) AS INTEGER) AS rank,
  artist, points
FROM s """, 20)

ALL_TIME_TOP_TRACKS_SQL = _keep_ranks(f"""
WITH p AS ({CHART_POINTS_SQL}),
s AS (SELECT artist, track_name, CAST(sum(points) AS BIGINT) AS points FROM p GROUP BY artist, track_name)
SELECT CAST(row_number() OVER (ORDER BY points DESC, artist ASC, track_name ASC) AS INTEGER) AS rank,
  artist, track_name, points
FROM s """, 20)

POSITION_SHARE_SQL = f"""
WITH {CHART_CTE},
s AS (
  SELECT country, CAST(year(week) AS INTEGER) AS year, position, CAST(sum(streams) AS BIGINT) AS streams
  FROM chart GROUP BY country, year(week), position
)
SELECT country, year, position, streams,
  100 * CAST(streams AS DOUBLE) / NULLIF(CAST(sum(streams) OVER (PARTITION BY country, year) AS DOUBLE), 0) AS percent
FROM s
"""

POSITION_CONCENTRATION_SQL = f"""
WITH s AS ({POSITION_SHARE_SQL}),
m AS (SELECT position, avg(percent) AS mean_percent FROM s GROUP BY position)
SELECT position, mean_percent,
  sum(mean_percent) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM m
"""

POSITION_BOX_STATS_SQL = f"""
WITH s AS (SELECT position, percent FROM ({POSITION_SHARE_SQL}) WHERE percent IS NOT NULL),
q AS (
  SELECT position, count(*) AS n,
    quantile_cont(percent, 0.25) AS q1, quantile_cont(percent, 0.5) AS median, quantile_cont(percent, 0.75) AS q3
  FROM s GROUP BY position
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.position, f.n, f.q1, f.median, f.q3,
  min(s.percent) FILTER (WHERE s.percent >= f.lo) AS whisker_low,
  max(s.percent) FILTER (WHERE s.percent <= f.hi) AS whisker_high,
  count(*) FILTER (WHERE s.percent < f.lo OR s.percent > f.hi) AS outliers
FROM f JOIN s ON f.position = s.position
GROUP BY f.position, f.n, f.q1, f.median, f.q3
"""

POSITION_STREAM_BAND_SQL = f"""
WITH {CHART_CTE},
s AS (
  SELECT position, count(*) AS n, avg(CAST(streams AS DOUBLE)) AS mean, stddev_samp(CAST(streams AS DOUBLE)) AS sd
  FROM chart WHERE streams IS NOT NULL GROUP BY position
)
SELECT position, n, mean, sd, mean - sd AS lower, mean + sd AS upper FROM s
"""

_RELEASE_DATE_SQL = """
CASE WHEN t.release_year IS NULL OR t.release_year = 0 THEN NULL
     WHEN regexp_full_match(t.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(t.release_date, '%Y-%m-%d') AS DATE)
     WHEN regexp_full_match(t.release_date, '[0-9]{4}-[0-9]{2}')
       THEN CAST(try_strptime(t.release_date || '-01', '%Y-%m-%d') AS DATE)
     WHEN regexp_full_match(t.release_date, '[0-9]{4}')
       THEN CAST(try_strptime(t.release_date || '-01-01', '%Y-%m-%d') AS DATE)
END
"""

TIME_TO_CHART_SQL = f"""
WITH {CHART_CTE}, {TRACKS_CTE},
d AS (
  SELECT track_id, country, min(week) AS debut_week,
    arg_min(position, (week, position)) AS debut_position
  FROM chart WHERE track_id IS NOT NULL GROUP BY track_id, country
),
r AS (SELECT t.track_id, {_RELEASE_DATE_SQL} AS release FROM tr t)
SELECT d.track_id, d.country, d.debut_week, d.debut_position, r.release,
  CAST(d.debut_week - r.release AS INTEGER) AS days_to_chart
FROM d LEFT JOIN r ON d.track_id = r.track_id
"""

TIME_TO_TOP_SQL = f"""
WITH {CHART_CTE}, {TRACKS_CTE},
d AS (
  SELECT track_id, country, min(week) AS debut_week, min(week) FILTER (WHERE position <= 1) AS top_week
  FROM chart WHERE track_id IS NOT NULL GROUP BY track_id, country
),
r AS (SELECT t.track_id, {_RELEASE_DATE_SQL} AS release FROM tr t)
SELECT d.track_id, d.country, d.debut_week, d.top_week,
  CAST(d.top_week - d.debut_week AS INTEGER) AS days_from_debut,
  CAST(d.top_week - r.release AS INTEGER) AS days_from_release
FROM d LEFT JOIN r ON d.track_id = r.track_id
WHERE d.top_week IS NOT NULL
"""

TIME_TO_TOP_BY_COUNTRY_SQL = f"""
WITH t AS (
  SELECT 1 AS top, * FROM ({TIME_TO_TOP_SQL})
  UNION ALL
  SELECT 5 AS top, * FROM ({TIME_TO_TOP_SQL.replace("position <= 1", "position <= 5")})
)
SELECT country, top, count(*) AS tracks, median(days_from_debut) AS median_days_from_debut,
  median(days_from_release) AS median_days_from_release
FROM t GROUP BY country, top
"""

COUNTRY_LEAD_LAG_SQL = f"""
WITH chart AS ({CLEAN_CHART_SQL}),
d AS (SELECT track_id, country, min(week) AS debut FROM chart WHERE track_id IS NOT NULL GROUP BY track_id, country),
p AS (
  SELECT a.country AS country_a, b.country AS country_b, date_diff('day', a.debut, b.debut) AS days
  FROM d a JOIN d b ON a.track_id = b.track_id AND a.country <> b.country
)
SELECT country_a, country_b, count(*) AS tracks, median(days) / 7 AS median_lead_weeks,
  count(*) FILTER (days > 0) AS a_first, count(*) FILTER (days < 0) AS b_first
FROM p GROUP BY country_a, country_b
"""

COUNTRY_CHART_OVERLAP_SQL = f"""
WITH c AS (SELECT DISTINCT country, week, track_id FROM ({CLEAN_CHART_SQL}) WHERE track_id IS NOT NULL),
n AS (SELECT country, week, count(*) AS tracks FROM c GROUP BY country, week),
m AS (
  SELECT a.country AS country_a, b.country AS country_b, a.week, a.tracks + b.tracks AS tracks
  FROM n a JOIN n b ON a.week = b.week AND a.country < b.country
),
s AS (
  SELECT a.country AS country_a, b.country AS country_b, a.week, a.track_id
  FROM c a JOIN c b ON a.week = b.week AND a.track_id = b.track_id AND a.country < b.country
),
w AS (SELECT country_a, country_b, week, count(*) AS shared FROM s GROUP BY country_a, country_b, week),
t AS (SELECT country_a, country_b, count(DISTINCT track_id) AS shared_tracks FROM s GROUP BY country_a, country_b)
SELECT country_a, country_b, count(*) AS weeks,
  avg(100.0 * coalesce(shared, 0) / (tracks - coalesce(shared, 0))) AS mean_overlap,
  coalesce(any_value(shared_tracks), 0) AS shared_tracks
FROM m LEFT JOIN w USING (country_a, country_b, week) LEFT JOIN t USING (country_a, country_b)
GROUP BY country_a, country_b
"""

RELEASE_TRAJECTORY_SQL = f"""
WITH {CHART_CTE},
top3 AS (SELECT artist FROM ({TOP_ARTISTS_IN_COUNTRY_SQL}) WHERE rank <= 3),
c AS (SELECT *, min(week) OVER (PARTITION BY track_id) AS debut FROM chart WHERE country = 'pl')
SELECT artist, track_id, track_name, week, CAST(trunc((week - debut) / 7) AS INTEGER) AS weeks_since_debut,
  position, streams
FROM c WHERE artist IN (SELECT artist FROM top3)
"""

# ---------------------------------------------------------------- jobs


def weekly_streams(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekly_streams(clean_chart(spark, root))


def country_weekly_streams(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekly_streams(clean_chart(spark, root), by=("country",)).select("week", "country", "streams")


def continent_weekly_streams(spark: SparkSession, root: str) -> DataFrame:
    return trends.continent_weekly_streams(clean_chart(spark, root), tables.countries(spark, root))


def user_metrics(spark: SparkSession, root: str) -> DataFrame:
    return trends.user_metrics(tables.user_counts(spark, root))


def streams_vs_users(spark: SparkSession, root: str) -> DataFrame:
    return trends.streams_vs_users(weekly_streams(spark, root), user_metrics(spark, root))


def artist_country_streams(spark: SparkSession, root: str) -> DataFrame:
    return rankings.artist_country_streams(clean_chart(spark, root))


def top_artists(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return rankings.top_artists(clean_chart(spark, root), n)


def top_artists_in_country(spark: SparkSession, root: str, country: str = "pl", n: int = 20) -> DataFrame:
    return rankings.top_artists(clean_chart(spark, root, [country]), n, country)


def top_artists_by_continent(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return rankings.top_artists_by_continent(clean_chart(spark, root), tables.countries(spark, root), n)


def global_local_overlap(spark: SparkSession, root: str, country: str = "pl", n: int = 20) -> DataFrame:
    return rankings.global_local_overlap(clean_chart(spark, root), country, n)


def artist_royalties(spark: SparkSession, root: str) -> DataFrame:
    return rankings.artist_royalties(clean_chart(spark, root))


def number_one_reach(spark: SparkSession, root: str) -> DataFrame:
    return rankings.number_one_reach(clean_chart(spark, root))


def number_one_score(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return rankings.number_one_score(clean_chart(spark, root), n)


def top_number_ones_by_continent(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return rankings.top_number_ones_by_continent(clean_chart(spark, root), tables.countries(spark, root), n)


def number_one_share(spark: SparkSession, root: str, country: str = "pl", n: int = 20) -> DataFrame:
    return rankings.number_one_share(clean_chart(spark, root, [country]), country, n)


def artist_weekly_share(spark: SparkSession, root: str, country: str = "pl") -> DataFrame:
    return rankings.artist_weekly_share(clean_chart(spark, root, [country]), country)


def weekly_leaders(spark: SparkSession, root: str, country: str = "pl") -> DataFrame:
    return rankings.weekly_leaders(rankings.artist_weekly_share(clean_chart(spark, root, [country]), country))


def leader_history(spark: SparkSession, root: str, country: str = "pl", n: int = 20) -> DataFrame:
    return rankings.leader_history(clean_chart(spark, root, [country]), country, n)


def leader_weekly_series(spark: SparkSession, root: str, country: str = "pl", n: int = 10) -> DataFrame:
    return rankings.leader_weekly_series(clean_chart(spark, root, [country]), country, n)


def chart_points(spark: SparkSession, root: str) -> DataFrame:
    return rankings.chart_points(clean_chart(spark, root))


def top_artists_by_points(spark: SparkSession, root: str, n: int = 20, country: str | None = None) -> DataFrame:
    return rankings.top_artists_by_points(chart_points(spark, root), n, country)


def all_time_top_tracks(spark: SparkSession, root: str, n: int = 20, countries: list[str] | None = None) -> DataFrame:
    return rankings.all_time_top_tracks(chart_points(spark, root), n, countries)


def position_share(spark: SparkSession, root: str) -> DataFrame:
    return concentration.position_share(clean_chart(spark, root))


def position_concentration(spark: SparkSession, root: str) -> DataFrame:
    return concentration.position_concentration(position_share(spark, root))


def position_box_stats(spark: SparkSession, root: str) -> DataFrame:
    # The shares feed both the quartiles and the whiskers: process the chart once.
    return concentration.position_box_stats(materialize(position_share(spark, root)))


def position_stream_band(spark: SparkSession, root: str) -> DataFrame:
    return concentration.position_stream_band(clean_chart(spark, root))


def time_to_chart(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.time_to_chart(clean_chart(spark, root), compacted_tracks(spark, root))


def time_to_top(spark: SparkSession, root: str, rank: int = 1) -> DataFrame:
    return lifecycle.time_to_top(clean_chart(spark, root), compacted_tracks(spark, root), rank)


def time_to_top_by_country(spark: SparkSession, root: str) -> DataFrame:
    """How long tracks take to reach number one and the top five, compared by country."""
    return lifecycle.time_to_top_by_country(clean_chart(spark, root), compacted_tracks(spark, root))


def country_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Which markets chart common tracks first, for every ordered pair of countries."""
    return lifecycle.country_lead_lag(clean_chart(spark, root))


def country_chart_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many hits every two countries share, week by week."""
    # The tracks' countries feed the sizes and the pairs: process the chart once.
    return overlap.chart_overlap(materialize(overlap.track_countries(clean_chart(spark, root))))


def release_trajectory(spark: SparkSession, root: str, country: str = "pl", artists: list[str] | None = None) -> DataFrame:
    chart = clean_chart(spark, root, [country])
    chosen = artists if artists is not None else rankings.top_artists(chart, 3, country)
    return lifecycle.release_trajectory(chart, chosen, country)
