"""Audio-profile, similarity and geography jobs, with their results stated in SQL.

Profiles weigh each chart row's audio features by its streams; countries are
compared by the cosine of their profiles and placed by the centroids of their
border outlines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.geo import albers_xy_sql
from chartwise.operators import audio, geography, neighbours, similarity
from chartwise.operators import stats as stat_ops
from chartwise.plans.ingest import CLEAN_CHART_SQL, COMPACTED_TRACKS_SQL, clean_chart, compacted_tracks
from chartwise.session import materialize, run_dir
from chartwise.sources import tables
from chartwise.sources.schemas import FEATURES

# ---------------------------------------------------------------- results stated in SQL

_CT = f"chart AS ({CLEAN_CHART_SQL}), tr AS ({COMPACTED_TRACKS_SQL})"
_FEATURE_LIST = ", ".join(FEATURES)

WEIGHTED_FEATURES_SQL = f"""
WITH {_CT},
r AS (SELECT c.country, c.week, c.streams, {", ".join("t." + f for f in FEATURES)}
      FROM chart c LEFT JOIN tr t ON c.track_id = t.track_id)
SELECT country, week, {", ".join(
    f"CASE WHEN CAST(sum(streams) AS DOUBLE) <> 0 THEN coalesce(sum(CAST(streams AS DOUBLE) * CAST({f} AS DOUBLE)), 0)"
    f" / CAST(sum(streams) AS DOUBLE) END AS {f}" for f in FEATURES)}
FROM r GROUP BY country, week
"""

COUNTRY_PROFILE_SQL = f"""
WITH w AS ({WEIGHTED_FEATURES_SQL})
SELECT country, {", ".join(f"avg({f}) AS {f}" for f in FEATURES)} FROM w GROUP BY country
"""


def _cosine_sql(a: str, b: str) -> str:
    nulls = " OR ".join(f"{s}.{f} IS NULL" for s in (a, b) for f in FEATURES)
    dot = "0.0" + "".join(f" + {a}.{f} * {b}.{f}" for f in FEATURES)
    na = "0.0" + "".join(f" + {a}.{f} * {a}.{f}" for f in FEATURES)
    nb = "0.0" + "".join(f" + {b}.{f} * {b}.{f}" for f in FEATURES)
    return (
        f"CASE WHEN {nulls} THEN NULL WHEN ({na}) = 0 OR ({nb}) = 0 THEN 0.0 "
        f"ELSE ({dot}) / (sqrt({na}) * sqrt({nb})) END"
    )


COUNTRY_SIMILARITY_SQL = f"""
WITH p AS ({COUNTRY_PROFILE_SQL})
SELECT upper(a.country) AS country_a, upper(b.country) AS country_b, CAST({_cosine_sql("a", "b")} AS DOUBLE) AS similarity,
  ka.country_name AS name_a, ka.continent AS continent_a, kb.country_name AS name_b, kb.continent AS continent_b
FROM p a JOIN p b ON a.country <> b.country
LEFT JOIN countries ka ON upper(a.country) = upper(ka.country_code)
LEFT JOIN countries kb ON upper(b.country) = upper(kb.country_code)
"""

CONTINENT_SIMILARITY_MATRIX_SQL = f"""
WITH s AS ({COUNTRY_SIMILARITY_SQL})
SELECT continent_a, continent_b, avg(similarity) AS similarity, count(*) AS pairs
FROM s WHERE continent_a IS NOT NULL AND continent_b IS NOT NULL GROUP BY continent_a, continent_b
"""

_X, _Y = albers_xy_sql("lon", "lat")

COUNTRY_CENTROIDS_SQL = f"""
WITH v AS (SELECT country_code, polygon, ring, seq, {_X} AS x, {_Y} AS y FROM borders),
e AS (
  SELECT country_code, polygon, ring, x, y,
    lead(x) OVER (PARTITION BY country_code, polygon, ring ORDER BY seq) AS x2,
    lead(y) OVER (PARTITION BY country_code, polygon, ring ORDER BY seq) AS y2
  FROM v
),
r AS (
  SELECT country_code, ring, sum(x * y2 - x2 * y) / 2.0 AS area,
    sum((x + x2) * (x * y2 - x2 * y)) AS mx, sum((y + y2) * (x * y2 - x2 * y)) AS my
  FROM e WHERE x2 IS NOT NULL GROUP BY country_code, polygon, ring
),
w AS (
  SELECT country_code, CASE WHEN ring = 0 THEN 1.0 ELSE -1.0 END * abs(area) AS w,
    mx / (6.0 * area) AS cx, my / (6.0 * area) AS cy
  FROM r WHERE area <> 0
)
SELECT country_code, sum(w * cx) / sum(w) AS x_m, sum(w * cy) / sum(w) AS y_m, sum(w) / 1e6 AS area_km2
FROM w GROUP BY country_code
"""

COUNTRY_DISTANCE_TABLE_SQL = f"""
WITH c AS ({COUNTRY_CENTROIDS_SQL}),
d AS (
  SELECT a.country_code AS country_a, b.country_code AS country_b,
    sqrt((a.x_m - b.x_m) ** 2 + (a.y_m - b.y_m) ** 2) / 1000.0 AS distance_km
  FROM c a JOIN c b ON a.country_code <> b.country_code
)
SELECT * FROM d WHERE distance_km <> 0
"""

SIMILARITY_VS_DISTANCE_SQL = f"""
WITH s AS ({COUNTRY_SIMILARITY_SQL}), d AS ({COUNTRY_DISTANCE_TABLE_SQL})
SELECT s.country_a, s.country_b, s.similarity, d.distance_km, s.continent_a, s.continent_b,
  s.continent_a || ' - ' || s.continent_b AS continent_pair
FROM s JOIN d ON s.country_a = d.country_a AND s.country_b = d.country_b
WHERE s.country_a > s.country_b
"""

CONTINENT_PAIR_RANKING_SQL = f"""
WITH p AS ({SIMILARITY_VS_DISTANCE_SQL}), s AS ({COUNTRY_SIMILARITY_SQL})
SELECT CAST(row_number() OVER (ORDER BY p.similarity ASC NULLS LAST, p.distance_km ASC NULLS LAST,
         p.country_a ASC, p.country_b ASC) AS INTEGER) AS rank,
  p.country_a, p.country_b, s.name_a, s.name_b, p.similarity, p.distance_km
FROM p LEFT JOIN s ON p.country_a = s.country_a AND p.country_b = s.country_b
WHERE p.continent_a = 'Europe' AND p.continent_b = 'Europe'
"""

COUNTRY_NEIGHBOURS_SQL = f"""
WITH s AS ({COUNTRY_SIMILARITY_SQL}), d AS ({COUNTRY_DISTANCE_TABLE_SQL}),
m AS (
  SELECT s.country_b, s.name_b, s.continent_b, s.similarity, d.distance_km
  FROM s LEFT JOIN d ON d.country_a = 'PL' AND d.country_b = s.country_b
  WHERE s.country_a = 'PL'
)
SELECT *, CAST(row_number() OVER (ORDER BY distance_km ASC NULLS LAST, country_b ASC) AS INTEGER) AS distance_rank
FROM m
"""

PAIR_SIMILARITY_TREND_SQL = f"""
WITH w AS ({WEIGHTED_FEATURES_SQL})
SELECT a.week, CAST({_cosine_sql("a", "b")} AS DOUBLE) AS similarity
FROM w a JOIN w b ON a.week = b.week WHERE a.country = 'pl' AND b.country = 'us'
"""

WEEKLY_COUNTRY_SIMILARITY_SQL = f"""
WITH w AS ({WEIGHTED_FEATURES_SQL}),
p AS (
  SELECT a.country AS country_a, b.country AS country_b, a.week,
    CAST({_cosine_sql("a", "b")} AS DOUBLE) AS similarity,
    CAST(a.week - DATE '2015-01-02' AS DOUBLE) / 365.25 AS t
  FROM w a JOIN w b ON a.week = b.week AND a.country < b.country
)
SELECT country_a, country_b, count(similarity) AS weeks, avg(similarity) AS mean_similarity,
  regr_slope(similarity, t) AS slope_per_year
FROM p GROUP BY country_a, country_b
"""

DISTANCE_SIMILARITY_HISTOGRAM_SQL = f"""
WITH p AS (SELECT distance_km, similarity FROM ({SIMILARITY_VS_DISTANCE_SQL})
           WHERE distance_km IS NOT NULL AND similarity IS NOT NULL),
r AS (SELECT min(distance_km) AS dlo, max(distance_km) AS dhi, min(similarity) AS slo, max(similarity) AS shi FROM p),
b AS (
  SELECT
    CASE WHEN dhi = dlo THEN 0 ELSE least(CAST(floor(20.0::DOUBLE * (distance_km - dlo) / (dhi - dlo)) AS INTEGER), 19) END
      AS distance_bin,
    CASE WHEN shi = slo THEN 0 ELSE least(CAST(floor(20.0::DOUBLE * (similarity - slo) / (shi - slo)) AS INTEGER), 19) END
      AS similarity_bin,
    dlo, dhi, slo, shi
  FROM p CROSS JOIN r
)
SELECT distance_bin, similarity_bin, dlo + distance_bin * (dhi - dlo) / 20.0::DOUBLE AS distance_from,
  slo + similarity_bin * (shi - slo) / 20.0::DOUBLE AS similarity_from, count(*) AS pairs
FROM b GROUP BY distance_bin, similarity_bin, dlo, dhi, slo, shi
"""

_POP_ATTRS = audio.POPULARITY_ATTRIBUTES

FEATURES_BY_POPULARITY_SQL = f"""
WITH {_CT},
c AS (SELECT *, sum(streams) OVER (PARTITION BY country, week) AS total FROM chart),
r AS (
  SELECT t.popularity, t.release_year, t.duration_ms, {", ".join("t." + f for f in FEATURES)},
    CASE WHEN CAST(c.total AS DOUBLE) <> 0 THEN CAST(c.streams AS DOUBLE) / CAST(c.total AS DOUBLE) END AS w
  FROM c LEFT JOIN tr t ON c.track_id = t.track_id
),
d AS (
  SELECT DISTINCT popularity, {", ".join(
      f"w * CAST({a} AS DOUBLE) AS {a}" if a in FEATURES else a for a in _POP_ATTRS)}
  FROM r
)
SELECT popularity, count(*) AS n, {", ".join(f"avg(CAST({a} AS DOUBLE)) AS {a}" for a in _POP_ATTRS)}
FROM d WHERE release_year IS NOT NULL AND release_year <> 0 GROUP BY popularity
"""

POPULARITY_TREND_LINES_SQL = f"""
WITH f AS ({FEATURES_BY_POPULARITY_SQL}),
l AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS attribute, CAST(popularity AS DOUBLE) AS x, {a} AS y FROM f" for a in _POP_ATTRS)}),
v AS (SELECT * FROM l WHERE x IS NOT NULL AND y IS NOT NULL),
names AS (SELECT * FROM (VALUES {", ".join(f"('{a}')" for a in _POP_ATTRS)}) t(attribute))
SELECT names.attribute, coalesce(count(v.x), 0) AS n, regr_slope(v.y, v.x) AS slope, regr_intercept(v.y, v.x) AS intercept
FROM names LEFT JOIN v ON names.attribute = v.attribute GROUP BY names.attribute
"""

SONG_STREAMS_BY_POPULARITY_SQL = f"""
WITH chart AS ({CLEAN_CHART_SQL}), tr AS ({COMPACTED_TRACKS_SQL}),
s AS (SELECT track_id, sum(streams) AS total FROM chart WHERE track_id IS NOT NULL GROUP BY track_id)
SELECT tr.popularity, count(*) AS tracks, CAST(sum(total) AS BIGINT) AS streams, avg(CAST(total AS DOUBLE)) AS mean_streams
FROM s LEFT JOIN tr ON s.track_id = tr.track_id GROUP BY tr.popularity
"""

STREAMS_BY_POPULARITY_SQL = f"""
WITH {_CT},
c AS (SELECT *, sum(streams) OVER (PARTITION BY country, week) AS total FROM chart)
SELECT t.popularity, count(*) AS rows, avg(CAST(c.total AS DOUBLE)) AS mean_streams
FROM c LEFT JOIN tr t ON c.track_id = t.track_id GROUP BY t.popularity
"""

SEASONAL_FEATURE_CONTRAST_SQL = f"""
WITH w AS ({WEIGHTED_FEATURES_SQL}),
s AS (SELECT *, CASE WHEN month(week) IN (6, 7, 8) THEN 'summer' WHEN month(week) IN (12, 1, 2) THEN 'winter' END
      AS season FROM w)
SELECT country, season, count(*) AS weeks, {", ".join(f"avg({f}) AS {f}" for f in FEATURES)}
FROM s WHERE season IS NOT NULL GROUP BY country, season
"""

# ---------------------------------------------------------------- jobs


_SCALED = ", ".join(f"CASE WHEN min({f}) OVER () < max({f}) OVER () THEN {f} / stddev_pop({f}) OVER () ELSE 0 END AS {f}" for f in FEATURES)
SIMILAR_TRACKS_SQL = f"""
WITH {_CT},
s AS (
  SELECT track_id, {_SCALED} FROM tr
  WHERE track_id IN (SELECT track_id FROM chart WHERE track_id IS NOT NULL)
    AND {" AND ".join(f"isfinite(CAST({f} AS DOUBLE))" for f in FEATURES)}
),
d AS (
  SELECT a.track_id, b.track_id AS other_track_id, sqrt({" + ".join(f"(a.{f} - b.{f}) ** 2" for f in FEATURES)}) AS distance
  FROM s a JOIN s b ON a.track_id <> b.track_id
)
SELECT track_id, CAST(row_number() OVER (PARTITION BY track_id ORDER BY distance, other_track_id) AS INTEGER) AS rank,
  other_track_id, distance
FROM d QUALIFY rank <= 10
"""


def similar_tracks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every charted track the ``k`` others that sound most like it."""
    charted = clean_chart(spark, root).select("track_id").distinct()
    tracks = compacted_tracks(spark, root).join(charted, "track_id", "left_semi")
    return neighbours.similar_tracks(materialize(neighbours.scaled_features(tracks, FEATURES)), k)


def weighted_features(spark: SparkSession, root: str) -> DataFrame:
    return audio.weighted_features(clean_chart(spark, root), compacted_tracks(spark, root))


def country_profile(spark: SparkSession, root: str) -> DataFrame:
    return audio.country_profile(weighted_features(spark, root))


def country_similarity(spark: SparkSession, root: str) -> DataFrame:
    return similarity.country_similarity(country_profile(spark, root), tables.countries(spark, root))


def continent_similarity_matrix(spark: SparkSession, root: str) -> DataFrame:
    return similarity.continent_similarity_matrix(country_similarity(spark, root))


def country_centroids(spark: SparkSession, root: str) -> DataFrame:
    return geography.country_centroids(tables.borders(spark, root))


def country_distances(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres between country centroids (not written)."""
    return geography.country_distances(country_centroids(spark, root))


def write_distance_csv(distances: DataFrame, path: str) -> None:
    """Write the distance table as headed CSV with columns from, to, distance."""
    distances.select(
        F.col("country_a").alias("from"), F.col("country_b").alias("to"), F.col("distance_km").alias("distance")
    ).write.mode("overwrite").option("header", True).csv(path)


def read_distance_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a distance CSV back; country codes stay text, so 'NA' (Namibia) is kept."""
    return (
        spark.read.schema("from string, to string, distance double")
        .option("header", True)
        .csv(path)
        .select(F.col("from").alias("country_a"), F.col("to").alias("country_b"), F.col("distance").alias("distance_km"))
    )


def country_distance_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the distance table as headed CSV in a new run folder and return it read back."""
    path = os.path.join(run_dir(spark, "country_distances"), "distances")
    write_distance_csv(country_distances(spark, root), path)
    return read_distance_csv(spark, path)


def similarity_vs_distance(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similarity_vs_distance(country_similarity(spark, root), country_distances(spark, root))


def continent_pair_ranking(spark: SparkSession, root: str, continent: str = "Europe") -> DataFrame:
    # Similarities feed both the pairs and their names: process the chart once.
    sims = materialize(country_similarity(spark, root))
    pairs = similarity.similarity_vs_distance(sims, country_distances(spark, root))
    return similarity.continent_pair_ranking(pairs, sims, continent)


def country_neighbours(spark: SparkSession, root: str, country: str = "PL") -> DataFrame:
    return similarity.country_neighbours(country_similarity(spark, root), country_distances(spark, root), country)


def pair_similarity_trend(spark: SparkSession, root: str, a: str = "pl", b: str = "us") -> DataFrame:
    return similarity.pair_similarity_trend(weighted_features(spark, root), a, b)


def weekly_country_similarity(spark: SparkSession, root: str) -> DataFrame:
    return similarity.weekly_country_similarity(weighted_features(spark, root))


def distance_similarity_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    # The pairs feed both the bin edges and the counts: process the chart once.
    pairs = materialize(similarity_vs_distance(spark, root))
    return stat_ops.histogram_2d(pairs, "distance_km", "similarity", bins, "distance", "similarity")


def features_by_popularity(spark: SparkSession, root: str) -> DataFrame:
    return audio.features_by_popularity(clean_chart(spark, root), compacted_tracks(spark, root))


def popularity_trend_lines(spark: SparkSession, root: str) -> DataFrame:
    return stat_ops.trend_lines(features_by_popularity(spark, root), "popularity", audio.POPULARITY_ATTRIBUTES)


def song_streams_by_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Tracks' popularity scores set against their own total streams."""
    return audio.song_streams_by_popularity(clean_chart(spark, root), compacted_tracks(spark, root))


def streams_by_popularity(spark: SparkSession, root: str) -> DataFrame:
    return audio.streams_by_popularity(clean_chart(spark, root), compacted_tracks(spark, root))


def seasonal_feature_contrast(spark: SparkSession, root: str) -> DataFrame:
    return audio.seasonal_feature_contrast(weighted_features(spark, root))
