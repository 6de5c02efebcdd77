"""Properties on generated charts: shares add to 100 and results ignore partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartwise.operators import compaction, concentration, rankings
from chartwise.sources.schemas import CHART, LANDED_CHART

ARTISTS = ["A", "B", "C", "Ä", "a", "B "]
WEEKS = [dt.date(2020, 1, 3) + dt.timedelta(days=7 * i) for i in range(4)]


@st.composite
def charts(draw):
    """Made-up clean charts: up to two countries, four weeks, short charts."""
    rows = []
    for country in draw(st.lists(st.sampled_from(["pl", "de"]), min_size=1, max_size=2, unique=True)):
        for week in draw(st.lists(st.sampled_from(WEEKS), min_size=1, max_size=4, unique=True)):
            depth = draw(st.integers(min_value=1, max_value=6))
            for position in range(1, depth + 1):
                streams = draw(st.one_of(st.none(), st.integers(min_value=0, max_value=10**7)))
                artist = draw(st.sampled_from(ARTISTS))
                rows.append((country, week, position, artist, f"t{position}", f"id{position}", streams))
    return rows


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _sum_to_100(groups: dict) -> None:
    for total in groups.values():
        assert total == pytest.approx(100.0, abs=1e-6)


@SETTINGS
@given(charts())
def test_weekly_shares_add_to_100(spark, rows):
    chart = spark.createDataFrame(rows, CHART)
    shares = rankings.artist_weekly_share(chart, "pl").collect()
    groups: dict = {}
    for r in shares:
        if r.percent is not None:
            groups[r.week] = groups.get(r.week, 0.0) + r.percent
    _sum_to_100(groups)


@SETTINGS
@given(charts())
def test_position_shares_add_to_100(spark, rows):
    chart = spark.createDataFrame(rows, CHART)
    groups: dict = {}
    for r in concentration.position_share(chart).collect():
        if r.percent is not None:
            groups[(r.country, r.year)] = groups.get((r.country, r.year), 0.0) + r.percent
    _sum_to_100(groups)


@SETTINGS
@given(charts(), st.integers(min_value=1, max_value=7))
def test_rankings_ignore_partitioning(spark, rows, parts):
    chart = spark.createDataFrame(rows, CHART)
    shuffled = chart.repartition(parts).sortWithinPartitions(F.rand(7))
    for op in (lambda c: rankings.top_artists(c, 3), lambda c: rankings.number_one_score(c, 3)):
        assert op(chart).collect() == op(shuffled).collect()


@SETTINGS
@given(charts(), st.integers(min_value=1, max_value=3))
def test_compaction_ignores_copies(spark, rows, copies):
    # Made-up landed rows built from a generated chart: one file per country and week.
    landed = [
        (str(p), t, a, None if s is None else str(s), "u", i, c, w.isoformat(),
         f"{c}_{w.isoformat()}--x.csv", dt.datetime(2021, 1, 1))
        for c, w, p, a, t, i, s in rows
    ]
    raw = spark.createDataFrame(landed, LANDED_CHART)
    once = sorted(compaction.clean_chart(raw).collect())
    many = spark.createDataFrame(landed * copies, LANDED_CHART).repartition(3)
    assert sorted(compaction.clean_chart(many).collect()) == once
    assert len(once) == len(rows)


FRAGMENTS = ["alternative", "metal", "dance", "pop", "jazz", "rock", "hip hop", "rap", "r&b", "soul", "reggae",
             "punk", "classical", "indie", "folk", "house", "polish", "latin", "k-", "Trap", "POP", "nu"]


def _expected_family(genre: str, keep: tuple[str, ...]) -> str:
    from chartwise.functions.text import GENRE_KEYWORDS

    low = genre.lower()
    if any(k in low for k in keep):
        return genre
    found = [kw for kw in GENRE_KEYWORDS if kw in low]
    return found[-1] if found else genre


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=3).map(" ".join), min_size=1, max_size=12))
def test_genre_family_matches_keyword_rule(spark, genres):
    from chartwise.functions.text import POLISH_KEEP, genre_family

    # Made-up genre names assembled from keyword fragments.
    df = spark.createDataFrame([(g,) for g in genres], "genre string")
    rows = df.select(
        "genre",
        genre_family("genre").alias("f"),
        genre_family("genre", POLISH_KEEP).alias("f_pl"),
        genre_family(F.col("genre")).alias("f_col"),
        genre_family(F.col("genre"), POLISH_KEEP).alias("f_pl_col"),
    ).collect()
    for r in rows:
        assert r.f == r.f_col == _expected_family(r.genre, ())
        assert r.f_pl == r.f_pl_col == _expected_family(r.genre, POLISH_KEEP)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["x", "y", None])),
        min_size=1,
        max_size=20,
    ),
    st.integers(min_value=1, max_value=5),
)
def test_pick_one_per_key_ignores_order(spark, rows, parts):
    # Made-up keyed rows with ties and NULLs in the preference column.
    df = spark.createDataFrame(rows, "id string, popularity int, name string")
    once = sorted(compaction.pick_one_per_key(df, "id", ("popularity", True)).collect())
    shuffled = df.repartition(parts).sortWithinPartitions(F.rand(3))
    assert sorted(compaction.pick_one_per_key(shuffled, "id", ("popularity", True)).collect()) == once
    assert len(once) == len({r[0] for r in rows})
    for r in once:
        pops = [p for i, p, _ in rows if i == r.id and p is not None]
        assert r.popularity == (max(pops) if pops else None)
