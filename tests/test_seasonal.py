"""Seasonal-song jobs against SQL, plus the single-month rule on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from chartwise.operators import seasonal as ops
from chartwise.plans import seasonal as s
from chartwise.sources.schemas import CHART, TRACK
from tests.helpers import assert_same_rows

CASES = [
    (s.track_month_share, s.TRACK_MONTH_SHARE_SQL),
    (s.seasonal_tracks, s.SEASONAL_TRACKS_SQL),
    (s.seasonal_artists, s.SEASONAL_ARTISTS_SQL),
    (s.seasonal_curve, s.SEASONAL_CURVE_SQL),
    (s.season_onset, s.SEASON_ONSET_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_root), duck_odd, sql)


def _track(track_id: str, year: int):
    return (track_id, "a1", "Album", str(year), year, 1, False, 50) + (None,) * 12


def test_single_month_must_hold_half(spark):
    # Made-up chart: song A has 60% in December; song B 40% in November and 40% in December.
    d = dt.date
    chart = spark.createDataFrame(
        [
            ("pl", d(2019, 12, 6), 1, "X", "A", "ta", 60),
            ("pl", d(2019, 6, 7), 1, "X", "A", "ta", 40),
            ("pl", d(2019, 11, 1), 2, "Y", "B", "tb", 40),
            ("pl", d(2019, 12, 13), 2, "Y", "B", "tb", 40),
            ("pl", d(2019, 7, 5), 2, "Y", "B", "tb", 20),
        ],
        CHART,
    )
    tracks = spark.createDataFrame([_track("ta", 1994), _track("tb", 1990)], TRACK)
    shares = ops.track_month_share(chart, tracks)
    top = ops.seasonal_tracks(shares).collect()
    assert [(r.track_name, r.total) for r in top] == [("A", 100)]
    assert top[0].december_percent == pytest.approx(60.0)
