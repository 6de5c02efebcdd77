"""Filters, calendar columns and sampling on made-up rows and the test tables."""

from __future__ import annotations

import datetime as dt
import math

from chartwise.operators import filters
from chartwise.plans import ingest
from chartwise.sources.schemas import CHART

D = dt.date


def _chart(spark):
    # Made-up chart rows across two countries and three weeks.
    rows = [
        ("pl", D(2020, 1, 3), 1, "A", "a", "1", 10),
        ("pl", D(2020, 1, 10), 2, "B", "b", "2", 5),
        ("de", D(2020, 1, 3), 1, "C", "c", "3", None),
        ("us", D(2020, 2, 28), 1, "D", "d", "4", 7),
    ]
    return spark.createDataFrame(rows, CHART)


def test_filter_chart(spark):
    chart = _chart(spark)
    got = filters.filter_chart(chart, countries=["pl", "de"], position=1, start="2020-01-03", end="2020-01-31")
    assert sorted(r.artist for r in got.collect()) == ["A", "C"]


def test_release_years_and_genres(spark):
    # Made-up release years and genres, including unknown year 0 and NULLs.
    df = spark.createDataFrame(
        [(0, "pop"), (None, "rock"), (1975, None), (1978, "polish alternative rap"), (2001, "dance pop")],
        "release_year int, genre string",
    )
    assert [r.release_year for r in filters.filter_release_years(df, 1970, 1979).collect()] == [1975, 1978]
    got = filters.filter_genres(df, names=["pop"], contains="polish alternative").collect()
    assert sorted(r.genre for r in got) == ["polish alternative rap", "pop"]
    assert filters.filter_genres(df).count() == 4


def test_pairs_shares_calendar(spark):
    # Made-up country pairs and family shares.
    pairs = spark.createDataFrame([("PL", "DE"), ("DE", "PL"), ("PL", "PL")], "country_a string, country_b string")
    assert filters.filter_pairs(pairs).count() == 2
    assert [(r.country_a, r.country_b) for r in filters.filter_pairs(pairs, unordered=True).collect()] == [("PL", "DE")]
    shares = spark.createDataFrame([("a", 0.5), ("b", 0.51)], "family string, percent double")
    assert [r.family for r in filters.filter_min_share(shares).collect()] == ["b"]
    cal = filters.calendar_columns(_chart(spark)).where("country = 'us'").first()
    assert (cal.year, cal.month) == (2020, 2)


def test_key_sample_is_stable_and_sized(spark, root):
    chart = ingest.clean_chart(spark, root)
    n = chart.count()
    key = ["country", "week", "position"]
    a = filters.sample_rows(chart, 0.1, key=key)
    b = filters.sample_rows(chart, 0.1, key=key)
    assert sorted(a.collect()) == sorted(b.collect())
    assert abs(a.count() - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
