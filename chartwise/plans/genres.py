"""Genre and release-era analyses as runnable jobs, with their results stated in SQL.

Every job takes ``(spark, root)`` and works from the clean chart and the
compacted track and artist tables derived from the landed files under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.functions.text import NICHE_FAMILIES, POLISH_KEEP, genre_family_sql
from chartwise.operators import eras, genres
from chartwise.operators import stats as stat_ops
from chartwise.session import materialize
from chartwise.plans.ingest import (
    CLEAN_CHART_SQL,
    COMPACTED_ARTISTS_SQL,
    COMPACTED_TRACKS_SQL,
    clean_chart,
    compacted_artists,
    compacted_tracks,
)

# ---------------------------------------------------------------- results stated in SQL

FAMILY = genre_family_sql("genre")
FAMILY_PL = genre_family_sql("genre", keep=POLISH_KEEP)
_META = f"chart AS ({CLEAN_CHART_SQL}), tr AS ({COMPACTED_TRACKS_SQL}), ar AS ({COMPACTED_ARTISTS_SQL})"
_TRACK_GENRE = (
    "tg AS (SELECT t.track_id, a.genre FROM tr t JOIN ar a ON t.artist_id = a.artist_id WHERE a.genre IS NOT NULL)"
)


def _keep_ranks(sql: str, n: int) -> str:
    return f"SELECT * FROM ({sql}) WHERE rank <= {n}"


def _quote_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


GENRE_FAMILIES_SQL = f"""
WITH ar AS ({COMPACTED_ARTISTS_SQL})
SELECT DISTINCT genre, {FAMILY} AS family, {FAMILY_PL} AS family_pl FROM ar WHERE genre IS NOT NULL
"""


def _genre_artist_weekly_sql(where: str = "") -> str:
    return f"""
WITH {_META}, {_TRACK_GENRE}
SELECT c.week, tg.genre, c.artist, CAST(sum(c.streams) AS BIGINT) AS streams
FROM chart c JOIN tg ON c.track_id = tg.track_id {where}
GROUP BY c.week, tg.genre, c.artist
"""


GENRE_ARTIST_WEEKLY_SQL = _genre_artist_weekly_sql()
_GAW_PL = _genre_artist_weekly_sql("WHERE c.country = 'pl'")


def _share_sql(gaw: str, family: str) -> str:
    return f"""
WITH g AS ({gaw}),
f AS (SELECT {family} AS family, CAST(sum(streams) AS BIGINT) AS streams FROM g GROUP BY 1),
s AS (SELECT family, streams,
        100 * CAST(streams AS DOUBLE) / NULLIF(CAST((SELECT sum(streams) FROM f) AS DOUBLE), 0) AS percent FROM f)
SELECT * FROM s WHERE percent > 0.5
"""


GENRE_SHARE_SQL = _share_sql(GENRE_ARTIST_WEEKLY_SQL, FAMILY)
LOCAL_GENRE_SHARE_SQL = _share_sql(_GAW_PL, FAMILY_PL)


def _trend_sql(gaw: str, family: str) -> str:
    return f"""
WITH g AS ({gaw}),
f AS (SELECT week, {family} AS family, CAST(sum(streams) AS BIGINT) AS streams FROM g GROUP BY 1, 2)
SELECT week, family, streams,
  100 * CAST(streams AS DOUBLE) / NULLIF(CAST(sum(streams) OVER (PARTITION BY week) AS DOUBLE), 0) AS percent
FROM f
"""


GENRE_SHARE_TREND_SQL = _trend_sql(GENRE_ARTIST_WEEKLY_SQL, FAMILY)
LOCAL_GENRE_SHARE_TREND_SQL = _trend_sql(_GAW_PL, FAMILY_PL)

GENRE_ARTIST_TOTALS_SQL = f"""
WITH g AS ({GENRE_ARTIST_WEEKLY_SQL}),
f AS (SELECT {FAMILY} AS family, artist, streams FROM g)
SELECT family, artist, CAST(sum(streams) AS BIGINT) AS streams FROM f
WHERE family IN ({_quote_list(NICHE_FAMILIES)}) GROUP BY family, artist
"""

TOP_ARTISTS_BY_GENRE_SQL = _keep_ranks(
    f"""
WITH t AS ({GENRE_ARTIST_TOTALS_SQL})
SELECT family, CAST(row_number() OVER (PARTITION BY family ORDER BY streams DESC NULLS LAST, artist ASC) AS INTEGER)
  AS rank, artist, streams
FROM t
""",
    10,
)

GENRE_CHART_ENTRIES_SQL = f"""
WITH {_META}, {_TRACK_GENRE}
SELECT c.week, c.position, c.artist, c.track_name, c.streams FROM chart c
WHERE c.country = 'pl' AND c.week >= DATE '2021-01-01'
  AND c.track_id IN (SELECT track_id FROM tg WHERE genre = 'polish alternative')
"""

_CHARTED_GENRES = f"""
WITH {_META},
ids AS (SELECT DISTINCT track_id FROM chart WHERE track_id IS NOT NULL)
SELECT t.*, a.genre, {genre_family_sql("a.genre", keep=POLISH_KEEP)} AS family
FROM tr t JOIN ar a ON t.artist_id = a.artist_id
WHERE a.genre IS NOT NULL AND t.release_year >= 1900 AND t.track_id IN (SELECT track_id FROM ids)
"""

TOP_GENRES_BY_TRACKS_SQL = _keep_ranks(
    f"""
WITH k AS ({_CHARTED_GENRES}),
f AS (SELECT family, count(DISTINCT track_id) AS tracks FROM k GROUP BY family)
SELECT CAST(row_number() OVER (ORDER BY tracks DESC, family ASC) AS INTEGER) AS rank, family, tracks FROM f
""",
    20,
)

SELECT_GENRES_SQL = f"""
WITH t AS ({TOP_GENRES_BY_TRACKS_SQL}),
u AS (
  SELECT family, true AS in_top FROM t
  UNION ALL
  SELECT family, false AS in_top FROM (VALUES {", ".join("(" + _quote_list([f]) + ")" for f in genres.STUDIED_FAMILIES)}) v(family)
)
SELECT family, bool_or(in_top) AS in_top FROM u GROUP BY family
"""

_ATTRIBUTE_VALUE = "CASE a.attribute " + " ".join(
    f"WHEN '{name}' THEN "
    + ("CASE WHEN k.explicit THEN 1.0 WHEN NOT k.explicit THEN 0.0 END" if name == "explicit" else f"CAST(k.{name} AS DOUBLE)")
    for name in genres.GENRE_ATTRIBUTES
) + " END"

GENRE_FEATURES_LONG_SQL = f"""
WITH k AS ({_CHARTED_GENRES}), s AS ({SELECT_GENRES_SQL})
SELECT k.track_id, k.genre, k.family, a.attribute, CAST({_ATTRIBUTE_VALUE} AS DOUBLE) AS value
FROM k CROSS JOIN (VALUES {", ".join("('" + n + "')" for n in genres.GENRE_ATTRIBUTES)}) a(attribute)
WHERE k.family IN (SELECT family FROM s)
"""

GENRE_FEATURE_STATS_SQL = f"""
WITH l AS ({GENRE_FEATURES_LONG_SQL})
SELECT family, attribute, count(value) AS n, avg(value) AS mean, median(value) AS median
FROM l GROUP BY family, attribute
"""

GENRE_FEATURE_BOX_STATS_SQL = f"""
WITH s AS (SELECT family, attribute, value FROM ({GENRE_FEATURES_LONG_SQL}) WHERE value IS NOT NULL),
q AS (
  SELECT family, attribute, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3
  FROM s GROUP BY family, attribute
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.family, f.attribute, f.n, f.q1, f.median, f.q3,
  min(s.value) FILTER (WHERE s.value >= f.lo) AS whisker_low,
  max(s.value) FILTER (WHERE s.value <= f.hi) AS whisker_high,
  count(*) FILTER (WHERE s.value < f.lo OR s.value > f.hi) AS outliers
FROM f JOIN s ON f.family = s.family AND f.attribute = s.attribute
GROUP BY f.family, f.attribute, f.n, f.q1, f.median, f.q3
"""

RELEASE_YEAR_STREAMS_SQL = f"""
WITH {_META}
SELECT c.week, c.country, t.release_year, CAST(sum(c.streams) AS BIGINT) AS streams
FROM chart c JOIN tr t ON c.track_id = t.track_id
WHERE t.release_year IS NOT NULL AND t.release_year <> 0
GROUP BY c.week, c.country, t.release_year
"""

ERA_SHARE_TREND_SQL = f"""
WITH y AS ({RELEASE_YEAR_STREAMS_SQL}),
e AS (
  SELECT week, CASE WHEN release_year >= 2016 THEN CAST(release_year AS VARCHAR)
                    ELSE CAST(CAST(floor(release_year / 10) * 10 AS INTEGER) AS VARCHAR) END AS era,
    CAST(sum(streams) AS BIGINT) AS streams
  FROM y GROUP BY 1, 2
)
SELECT week, era, streams,
  100 * CAST(streams AS DOUBLE) / NULLIF(CAST(sum(streams) OVER (PARTITION BY week) AS DOUBLE), 0) AS percent
FROM e
"""

TOP_ALBUMS_BY_WEEK_SQL = _keep_ranks(
    f"""
WITH {_META},
s AS (
  SELECT c.week, c.artist, regexp_replace(t.album_name, '(?s) \\(.*\\)', '') AS album,
    CAST(sum(c.streams) AS BIGINT) AS streams
  FROM chart c JOIN tr t ON c.track_id = t.track_id
  WHERE c.week BETWEEN DATE '2018-05-01' AND DATE '2020-07-01' AND t.release_year BETWEEN 1970 AND 1979
  GROUP BY 1, 2, 3
)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY streams DESC NULLS LAST, artist ASC, album ASC)
  AS INTEGER) AS rank, artist, album, streams
FROM s
""",
    2,
)

# ---------------------------------------------------------------- jobs


def genre_families(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_families(compacted_artists(spark, root))


def genre_artist_weekly(spark: SparkSession, root: str, country: str | None = None) -> DataFrame:
    chart = clean_chart(spark, root, None if country is None else [country])
    return genres.genre_artist_weekly(chart, compacted_tracks(spark, root), compacted_artists(spark, root), country)


def genre_share(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_share(genre_artist_weekly(spark, root))


def local_genre_share(spark: SparkSession, root: str, country: str = "pl") -> DataFrame:
    return genres.genre_share(genre_artist_weekly(spark, root, country), keep=POLISH_KEEP)


def genre_share_trend(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_share_trend(genre_artist_weekly(spark, root))


def local_genre_share_trend(spark: SparkSession, root: str, country: str = "pl") -> DataFrame:
    return genres.genre_share_trend(genre_artist_weekly(spark, root, country), keep=POLISH_KEEP)


def genre_artist_totals(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_artist_totals(genre_artist_weekly(spark, root))


def top_artists_by_genre(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return genres.top_artists_by_genre(genre_artist_totals(spark, root), n)


def genre_chart_entries(
    spark: SparkSession,
    root: str,
    genre: str = "polish alternative",
    country: str = "pl",
    start: str = "2021-01-01",
) -> DataFrame:
    chart = clean_chart(spark, root, [country], (start, None))
    return genres.genre_chart_entries(
        chart, compacted_tracks(spark, root), compacted_artists(spark, root), genre, country, start
    )


def _charted(spark: SparkSession, root: str) -> DataFrame:
    return genres.charted_track_genres(clean_chart(spark, root), compacted_tracks(spark, root), compacted_artists(spark, root))


def top_genres_by_tracks(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return genres.top_genres_by_tracks(_charted(spark, root), n)


def select_genres(spark: SparkSession, root: str) -> DataFrame:
    return genres.select_genres(top_genres_by_tracks(spark, root))


def genre_features_long(spark: SparkSession, root: str) -> DataFrame:
    charted = _charted(spark, root)
    selected = genres.select_genres(genres.top_genres_by_tracks(charted))
    return genres.genre_features_long(charted, selected)


def genre_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    return stat_ops.mean_median(genre_features_long(spark, root), ["family", "attribute"])


def genre_feature_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    return stat_ops.mean_approx_median(genre_features_long(spark, root), ["family", "attribute"])


def genre_feature_box_stats(spark: SparkSession, root: str) -> DataFrame:
    # The values feed both the quartiles and the whiskers: process the chart once.
    return stat_ops.box_stats(materialize(genre_features_long(spark, root)), ["family", "attribute"])


def release_year_streams(spark: SparkSession, root: str) -> DataFrame:
    return eras.release_year_streams(clean_chart(spark, root), compacted_tracks(spark, root))


def era_share_trend(spark: SparkSession, root: str) -> DataFrame:
    return eras.era_share_trend(release_year_streams(spark, root))


def top_albums_by_week(
    spark: SparkSession,
    root: str,
    years: tuple[int, int] = (1970, 1979),
    start: str = "2018-05-01",
    end: str = "2020-07-01",
    n: int = 2,
) -> DataFrame:
    chart = clean_chart(spark, root, weeks=(start, end))
    return eras.top_albums_by_week(chart, compacted_tracks(spark, root), years, start, end, n)
