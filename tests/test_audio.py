"""Audio-profile, similarity and geography jobs against SQL, plus geometry laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chartwise.functions.geo import EPSG_3310, GRS80_A, GRS80_INV_F, albers_xy
from chartwise.functions.vectors import cosine
from chartwise.operators import geography
from chartwise.plans import audio as a
from chartwise.sources.schemas import BORDER_VERTEX
from tests.helpers import assert_same_rows

CASES = [
    (a.weighted_features, a.WEIGHTED_FEATURES_SQL),
    (a.country_profile, a.COUNTRY_PROFILE_SQL),
    (a.country_similarity, a.COUNTRY_SIMILARITY_SQL),
    (a.continent_similarity_matrix, a.CONTINENT_SIMILARITY_MATRIX_SQL),
    (a.country_centroids, a.COUNTRY_CENTROIDS_SQL),
    (a.country_distance_table, a.COUNTRY_DISTANCE_TABLE_SQL),
    (a.similarity_vs_distance, a.SIMILARITY_VS_DISTANCE_SQL),
    (a.continent_pair_ranking, a.CONTINENT_PAIR_RANKING_SQL),
    (a.country_neighbours, a.COUNTRY_NEIGHBOURS_SQL),
    (a.pair_similarity_trend, a.PAIR_SIMILARITY_TREND_SQL),
    (a.weekly_country_similarity, a.WEEKLY_COUNTRY_SIMILARITY_SQL),
    (a.distance_similarity_histogram, a.DISTANCE_SIMILARITY_HISTOGRAM_SQL),
    (a.features_by_popularity, a.FEATURES_BY_POPULARITY_SQL),
    (a.popularity_trend_lines, a.POPULARITY_TREND_LINES_SQL),
    (a.song_streams_by_popularity, a.SONG_STREAMS_BY_POPULARITY_SQL),
    (a.streams_by_popularity, a.STREAMS_BY_POPULARITY_SQL),
    (a.seasonal_feature_contrast, a.SEASONAL_FEATURE_CONTRAST_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql, rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_root), duck_odd, sql, rel=1e-7, abs_tol=1e-7)


def test_similarity_is_symmetric_and_bounded(spark, root):
    rows = {(r.country_a, r.country_b): r.similarity for r in a.country_similarity(spark, root).collect()}
    assert rows
    for (x, y), s in rows.items():
        assert x != y
        assert -1.0 - 1e-12 <= s <= 1.0 + 1e-12
        assert math.isclose(s, rows[(y, x)], rel_tol=1e-12)


def test_cosine_edge_cases(spark):
    # Made-up vectors: parallel, zero, with a NULL, and scaled.
    df = spark.createDataFrame(
        [(1.0, 0.0, 2.0, 0.0), (0.0, 0.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0), (3.0, 4.0, 6.0, 8.0)],
        "a1 double, a2 double, b1 double, b2 double",
    )
    got = [r.c for r in df.select(cosine([F.col("a1"), F.col("a2")], [F.col("b1"), F.col("b2")]).alias("c")).collect()]
    assert got[0] == pytest.approx(1.0)
    assert got[1] == 0.0
    assert got[2] is None
    assert got[3] == pytest.approx(1.0)


def _authalic_area(lat1: float, lat2: float, dlon_deg: float) -> float:
    """Area in m² of a latitude-longitude cell on the GRS80 ellipsoid."""
    f = 1 / GRS80_INV_F
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi: float) -> float:
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    return 0.5 * GRS80_A**2 * math.radians(dlon_deg) * abs(q(math.radians(lat2)) - q(math.radians(lat1)))


def test_projection_keeps_area(spark):
    # A made-up 2x2 degree cell near Poland, with many vertices along each parallel.
    lat1, lat2, lon1, lon2 = 50.0, 52.0, 18.0, 20.0
    steps = 400
    ring = [(lon1 + (lon2 - lon1) * i / steps, lat1) for i in range(steps + 1)]
    ring += [(lon2 - (lon2 - lon1) * i / steps, lat2) for i in range(steps + 1)]
    ring.append(ring[0])
    rows = [("XX", 0, 0, i, lon, lat) for i, (lon, lat) in enumerate(ring)]
    got = geography.country_centroids(spark.createDataFrame(rows, BORDER_VERTEX)).first()
    expected_km2 = _authalic_area(lat1, lat2, lon2 - lon1) / 1e6
    assert got.area_km2 == pytest.approx(expected_km2, rel=1e-4)


def test_holes_subtract_and_orientation_does_not_matter(spark):
    # Made-up outline (counter-clockwise) with a clockwise hole in its lower-left
    # quarter, placed on the projection's central meridian where axes align.
    outer = [(-121.0, 36.0), (-119.0, 36.0), (-119.0, 38.0), (-121.0, 38.0), (-121.0, 36.0)]
    hole = [(-120.5, 36.5), (-120.5, 37.0), (-120.0, 37.0), (-120.0, 36.5), (-120.5, 36.5)]
    rows = [("AA", 0, 0, i, x, y) for i, (x, y) in enumerate(outer)]
    rows += [("AA", 0, 1, i, x, y) for i, (x, y) in enumerate(hole)]
    rows += [("BB", 0, 0, i, x, y) for i, (x, y) in enumerate(reversed(outer))]
    got = {r.country_code: r for r in geography.country_centroids(spark.createDataFrame(rows, BORDER_VERTEX)).collect()}
    assert got["AA"].area_km2 < got["BB"].area_km2
    assert got["AA"].area_km2 == pytest.approx(got["BB"].area_km2 * 0.9375, rel=2e-2)
    # Removing the lower-left hole moves the centroid up and right.
    assert got["AA"].x_m > got["BB"].x_m and got["AA"].y_m > got["BB"].y_m


def test_distances_symmetric(spark, root):
    d = {(r.country_a, r.country_b): r.distance_km for r in a.country_distances(spark, root).collect()}
    assert d
    for (x, y), km in d.items():
        assert km > 0 and math.isclose(km, d[(y, x)], rel_tol=1e-12)


def test_projection_origin(spark):
    # The projection's own origin, a made-up single vertex.
    df = spark.createDataFrame([(-120.0, 0.0)], "lon double, lat double")
    x, y = albers_xy(F.col("lon"), F.col("lat"), EPSG_3310)
    r = df.select(x.alias("x"), y.alias("y")).first()
    assert r.x == pytest.approx(0.0, abs=1e-6)
    assert r.y == pytest.approx(EPSG_3310.false_northing, abs=1e-3)


def test_projection_round_trip(spark):
    from chartwise.functions.geo import albers_inverse

    # Made-up points spread over several continents and both hemispheres.
    pts = [(19.0, 52.0), (-99.0, 40.0), (138.0, 36.0), (-53.0, -11.0), (17.0, -22.0), (-120.0, 37.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = albers_xy(F.col("lon"), F.col("lat"))
    lon2, lat2 = albers_inverse(x, y)
    for r in df.select("lon", "lat", lon2.alias("lon2"), lat2.alias("lat2")).collect():
        assert r.lon2 == pytest.approx(r.lon, abs=1e-7)
        assert r.lat2 == pytest.approx(r.lat, abs=1e-6)


def test_haversine_distances(spark, root):
    from chartwise.operators import geography as geo_ops
    from chartwise.sources import tables

    centroids = geo_ops.country_centroids(tables.borders(spark, root))
    planar = {(r.country_a, r.country_b): r.distance_km for r in geo_ops.country_distances(centroids).collect()}
    sphere = {(r.country_a, r.country_b): r.distance_km
              for r in geo_ops.country_distances(centroids, metric="haversine").collect()}
    assert set(planar) == set(sphere)
    for k, km in sphere.items():
        assert 0 < km <= math.pi * 6371.0088 + 1e-6
        assert km == pytest.approx(sphere[(k[1], k[0])])


def test_long_outlines_are_followed_in_stretches(spark, root):
    from chartwise.operators import geography
    from chartwise.sources import tables

    borders = geography.project_vertices(tables.borders(spark, root).where("seq % 5 != 3"))  # with gaps in the numbers
    rows = borders.orderBy("country_code", "polygon", "ring", "seq").collect()
    expected = sorted(
        (a.country_code, a.polygon, a.ring, a.x, a.y, b.x, b.y)
        for a, b in zip(rows, rows[1:], strict=False)
        if (a.country_code, a.polygon, a.ring) == (b.country_code, b.polygon, b.ring)
    )
    for stretch in (4, 10_000):
        assert sorted(map(tuple, geography.ring_edges(borders, stretch).collect())) == expected
