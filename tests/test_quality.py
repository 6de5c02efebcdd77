"""Quality and breadth reports against their SQL statements."""

from __future__ import annotations

import pytest

from chartwise.plans import quality as q
from tests.helpers import assert_same_rows

CASES = [
    (q.reject_summary, q.REJECT_SUMMARY_SQL),
    (q.chart_depth, q.CHART_DEPTH_SQL),
    (q.artist_catalog_reach, q.ARTIST_CATALOG_REACH_SQL),
    (q.artist_country_debuts, q.ARTIST_COUNTRY_DEBUTS_SQL),
    (q.weekly_turnover, q.WEEKLY_TURNOVER_SQL),
    (q.artist_market_spread, q.ARTIST_MARKET_SPREAD_SQL),
    (q.track_longevity, q.TRACK_LONGEVITY_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, root, duck, job, sql):
    assert assert_same_rows(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_root), duck_odd, sql)


def test_depth_counts_gaps(spark, odd_root):
    rows = q.chart_depth(spark, odd_root).collect()
    assert rows and all(r.missing_positions >= 0 for r in rows)


def test_turnover_on_made_up_weeks(spark):
    import datetime as dt

    from chartwise.operators import quality
    from chartwise.sources.schemas import CHART

    # Made-up chart: week 2 keeps one of two tracks; week 4 follows a gap.
    d1, d2, d4 = dt.date(2020, 1, 3), dt.date(2020, 1, 10), dt.date(2020, 1, 24)
    rows = [
        ("pl", d1, 1, "A", "a", "t1", 5), ("pl", d1, 2, "B", "b", "t2", 4),
        ("pl", d2, 1, "B", "b", "t2", 6), ("pl", d2, 2, "C", "c", "t3", 3),
        ("pl", d4, 1, "B", "b", "t2", 2),
    ]
    got = {r.week: (r.positions, r.new_positions) for r in quality.weekly_turnover(spark.createDataFrame(rows, CHART)).collect()}
    assert got == {d1: (2, 2), d2: (2, 1), d4: (1, 1)}


def test_longevity_runs_on_made_up_weeks(spark):
    import datetime as dt

    from chartwise.operators import quality
    from chartwise.sources.schemas import CHART

    # Made-up chart: a track charts three weeks in a row, drops out, returns once.
    weeks = [dt.date(2020, 1, 3) + dt.timedelta(days=7 * i) for i in (0, 1, 2, 5)]
    rows = [("pl", w, 1, "A", "a", "t1", 1) for w in weeks]
    got = quality.track_longevity(spark.createDataFrame(rows, CHART)).first()
    assert (got.debut_week, got.weeks, got.longest_run) == (weeks[0], 4, 3)
