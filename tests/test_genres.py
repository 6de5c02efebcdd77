"""Genre and era analyses against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartwise.functions.text import genre_family
from chartwise.plans import genres as g
from tests.helpers import assert_same_rows

CASES = [
    (g.genre_families, g.GENRE_FAMILIES_SQL),
    (g.genre_artist_weekly, g.GENRE_ARTIST_WEEKLY_SQL),
    (g.genre_share, g.GENRE_SHARE_SQL),
    (g.local_genre_share, g.LOCAL_GENRE_SHARE_SQL),
    (g.genre_share_trend, g.GENRE_SHARE_TREND_SQL),
    (g.local_genre_share_trend, g.LOCAL_GENRE_SHARE_TREND_SQL),
    (g.genre_artist_totals, g.GENRE_ARTIST_TOTALS_SQL),
    (g.top_artists_by_genre, g.TOP_ARTISTS_BY_GENRE_SQL),
    (g.genre_chart_entries, g.GENRE_CHART_ENTRIES_SQL),
    (g.top_genres_by_tracks, g.TOP_GENRES_BY_TRACKS_SQL),
    (g.select_genres, g.SELECT_GENRES_SQL),
    (g.genre_features_long, g.GENRE_FEATURES_LONG_SQL),
    (g.genre_feature_stats, g.GENRE_FEATURE_STATS_SQL),
    (g.genre_feature_box_stats, g.GENRE_FEATURE_BOX_STATS_SQL),
    (g.release_year_streams, g.RELEASE_YEAR_STREAMS_SQL),
    (g.era_share_trend, g.ERA_SHARE_TREND_SQL),
    (g.top_albums_by_week, g.TOP_ALBUMS_BY_WEEK_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_root), duck_odd, sql)


def test_genre_family_examples(spark):
    # Made-up genre names covering keyword order, case and the local exemption.
    rows = [("indie rock",), ("trap latino",), ("dance pop",), ("polish alternative rap",), ("Metal",), ("k-pop",), ("kwaito",)]
    df = spark.createDataFrame(rows, "genre string")
    got = {
        r.genre: (r.f, r.f_pl)
        for r in df.select(
            "genre", genre_family("genre").alias("f"), genre_family("genre", keep=("polish alternative",)).alias("f_pl")
        ).collect()
    }
    assert got["indie rock"] == ("indie", "indie")
    assert got["trap latino"] == ("rap", "rap")
    assert got["dance pop"] == ("pop", "pop")
    assert got["polish alternative rap"] == ("rap", "polish alternative rap")
    assert got["Metal"] == ("metal", "metal")
    assert got["kwaito"] == ("kwaito", "kwaito")


def test_approx_median_is_within_rank_error(spark, root):
    exact = {(r.family, r.attribute): r for r in g.genre_feature_stats(spark, root).collect()}
    approx = g.genre_feature_stats_approx(spark, root).collect()
    assert approx and len(approx) == len(exact)
    values: dict = {}
    long = g.genre_features_long(spark, root).where(F.col("value").isNotNull())
    for r in long.collect():
        values.setdefault((r.family, r.attribute), []).append(r.value)
    for r in approx:
        e = exact[(r.family, r.attribute)]
        assert r.n == e.n
        assert (r.mean is None and e.mean is None) or abs(r.mean - e.mean) <= 1e-9 * max(1.0, abs(e.mean))
        vs = sorted(values.get((r.family, r.attribute), []))
        if not vs:
            assert r.approx_median is None
            continue
        n = len(vs)
        slack = 0.01 * n
        lo = max(1, int(n / 2 - slack))
        hi = min(n, int(n / 2 + slack) + 1)
        assert vs[lo - 1] <= r.approx_median <= vs[hi - 1]


def test_trend_family_filter_keeps_denominator(spark, root):
    from chartwise.operators import genres as ops

    weekly = g.genre_artist_weekly(spark, root)
    whole = {(r.week, r.family): r.percent for r in ops.genre_share_trend(weekly).collect()}
    some = ops.genre_share_trend(weekly, families=["pop", "rap"]).collect()
    assert some and all(r.family in ("pop", "rap") for r in some)
    for r in some:
        assert r.percent == whole[(r.week, r.family)]
