"""Golden examples: small made-up charts whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chartwise.operators import audio, concentration, genres, lifecycle, overlap, rankings, seasonal, stats
from chartwise.sources.schemas import CHART

W1, W2 = dt.date(2020, 1, 3), dt.date(2020, 1, 10)


def _chart(spark, rows):
    return spark.createDataFrame(rows, CHART)


def test_royalties_in_exact_decimals(spark):
    # Made-up chart: one artist with 470 streams, one with none counted.
    chart = _chart(spark, [("pl", W1, 1, "A", "a", "1", 470), ("pl", W1, 2, "B", "b", "2", None)])
    got = {r.artist: r for r in rankings.artist_royalties(chart).collect()}
    assert got["A"].gross == Decimal("2.05390")
    assert got["A"].publisher == Decimal("1.437730")
    assert got["A"].artist_share == Decimal("0.616170")
    assert got["B"].gross is None and got["B"].artist_share is None


def test_number_one_score_rewards_reach(spark):
    # Made-up number ones: A tops three countries one week and one the next; N = 6.
    rows = [
        ("pl", W1, 1, "A", "a", "1", 9), ("de", W1, 1, "A", "a", "1", 9), ("gb", W1, 1, "A", "a", "1", 9),
        ("pl", W2, 1, "A", "a", "1", 9), ("de", W2, 1, "B", "b", "2", 9), ("gb", W2, 1, "C", "c", "3", 9),
    ]
    got = {r.artist: r for r in rankings.number_one_score(_chart(spark, rows)).collect()}
    assert got["A"].score == pytest.approx(10 / 6) and got["A"].number_ones == 4
    assert got["A"].share == pytest.approx(4 / 6)
    assert got["A"].rank == 1 and got["B"].rank == 2 and got["C"].rank == 3


def test_points_per_year(spark):
    # Made-up year: positions 1, 1, 1, 2, 2 and 1 give 1,198 points.
    weeks = [dt.date(2020, 1, 3) + dt.timedelta(days=7 * i) for i in range(6)]
    rows = [("pl", w, p, "A", "a", "1", 5) for w, p in zip(weeks, (1, 1, 1, 2, 2, 1))]
    top = rankings.top_artists_by_points(rankings.chart_points(_chart(spark, rows))).collect()
    assert [(r.year, r.rank, r.artist, r.points) for r in top] == [(2020, 1, "A", 1198)]


def test_genre_share_example(spark):
    # Made-up weekly genre streams: 470 of dance pop and 300 of pop rap.
    weekly = spark.createDataFrame(
        [(W1, "dance pop", "A", 470), (W1, "pop rap", "B", 300)], "week date, genre string, artist string, streams bigint"
    )
    got = {r.family: r.percent for r in genres.genre_share(weekly).collect()}
    assert got["pop"] == pytest.approx(61.038961, abs=1e-6)
    assert got["rap"] == pytest.approx(38.961039, abs=1e-6)


def test_concentration_can_pass_100(spark):
    # Made-up charts: one a single position, the other split 50/50.
    rows = [("pl", W1, 1, "A", "a", "1", 100), ("de", W1, 1, "B", "b", "2", 50), ("de", W1, 2, "C", "c", "3", 50)]
    shares = concentration.position_share(_chart(spark, rows))
    got = [(r.position, r.mean_percent, r.cumulative) for r in concentration.position_concentration(shares).collect()]
    assert got == [(1, pytest.approx(75.0), pytest.approx(75.0)), (2, pytest.approx(50.0), pytest.approx(125.0))]


def test_tied_leaders_all_count(spark):
    # Made-up weeks: A leads alone, then A and B tie.
    rows = [
        ("pl", W1, 1, "A", "a", "1", 10), ("pl", W1, 2, "B", "b", "2", 5),
        ("pl", W2, 1, "A", "a", "1", 8), ("pl", W2, 2, "B", "b", "2", 8),
    ]
    leaders = rankings.weekly_leaders(rankings.artist_weekly_share(_chart(spark, rows), "pl"))
    assert {r.artist: r.weeks_led for r in leaders.collect()} == {"A": 2, "B": 1}


def _tracks(spark, rows):
    from chartwise.sources.schemas import TRACK

    out = []
    for track_id, album, release_date, year in rows:
        values = dict.fromkeys(TRACK.fieldNames())
        values.update(track_id=track_id, artist_id="r", album_name=album, release_date=release_date,
                      release_year=year, duration_ms=1, explicit=False, popularity=10)
        out.append(tuple(values[n] for n in TRACK.fieldNames()))
    return spark.createDataFrame(out, TRACK)


def test_old_albums_merge_editions(spark):
    from chartwise.operators import eras

    # Made-up week in range: two editions of one 1970s album outstream a third album.
    week = dt.date(2019, 3, 1)
    chart = _chart(spark, [
        ("pl", week, 1, "Band", "x", "t1", 40), ("pl", week, 2, "Band", "y", "t2", 30),
        ("pl", week, 3, "Other", "z", "t3", 60), ("pl", week, 4, "New", "n", "t4", 999),
    ])
    tracks = _tracks(spark, [("t1", "Hits (Deluxe)", "1975", 1975), ("t2", "Hits (Remastered)", "1975", 1975),
                             ("t3", "Solo", "1979-01", 1979), ("t4", "Fresh", "2018", 2018)])
    got = [(r.rank, r.artist, r.album, r.streams) for r in eras.top_albums_by_week(chart, tracks).collect()]
    assert got == [(1, "Band", "Hits", 70), (2, "Other", "Solo", 60)]


def test_debut_can_precede_release(spark):
    # Made-up track that charts five days before its stated release date.
    chart = _chart(spark, [("pl", dt.date(2020, 1, 3), 7, "A", "a", "t1", 5), ("pl", dt.date(2020, 1, 10), 3, "A", "a", "t1", 5)])
    tracks = _tracks(spark, [("t1", "X", "2020-01-08", 2020)])
    r = lifecycle.time_to_chart(chart, tracks).first()
    assert (r.debut_week, r.debut_position, r.days_to_chart) == (dt.date(2020, 1, 3), 7, -5)
    top = lifecycle.time_to_top(chart, tracks, rank=5).first()
    assert (top.top_week, top.days_from_debut, top.days_from_release) == (dt.date(2020, 1, 10), 7, 2)


def test_seasons_run_july_to_june(spark):
    from chartwise.operators import seasonal

    # Made-up seasonal song charting in December 2019 and in June 2020 (the same season).
    chart = _chart(spark, [
        ("pl", dt.date(2019, 12, 6), 1, "S", "Jingle", "t1", 9), ("de", dt.date(2019, 12, 6), 2, "S", "Jingle", "t1", 9),
        ("pl", dt.date(2020, 6, 26), 5, "S", "Jingle", "t1", 1), ("pl", dt.date(2020, 7, 3), 5, "S", "Jingle", "t1", 1),
    ])
    songs = spark.createDataFrame([("Jingle", "S")], "track_name string, artist string")
    got = sorted((r.season, r.first_week, r.countries) for r in seasonal.season_onset(chart, songs).collect())
    assert got == [(2019, dt.date(2019, 12, 6), 2), (2020, dt.date(2020, 7, 3), 1)]


def test_weeks_take_the_latest_quarter_on_or_before(spark):
    from chartwise.operators import trends

    # Made-up quarterly users and weekly totals around two quarter ends.
    users = spark.createDataFrame(
        [(dt.date(2017, 3, 31), 168.0, 66.1), (dt.date(2017, 6, 30), 182.4, None)], "date date, mau double, mau_premium double"
    )
    weekly = spark.createDataFrame(
        [(dt.date(2017, 3, 24), 1), (dt.date(2017, 3, 31), 2), (dt.date(2017, 6, 23), 3), (dt.date(2017, 7, 7), 4)],
        "week date, streams bigint",
    )
    got = {r.week: r for r in trends.streams_vs_users(weekly, trends.user_metrics(users)).collect()}
    assert got[dt.date(2017, 3, 24)].quarter_date is None
    assert got[dt.date(2017, 3, 31)].quarter_date == dt.date(2017, 3, 31)
    assert got[dt.date(2017, 6, 23)].mau == pytest.approx(168_000_000.0)
    assert got[dt.date(2017, 7, 7)].quarter_date == dt.date(2017, 6, 30)
    assert got[dt.date(2017, 7, 7)].premium_percent is None


def test_overlap_and_number_one_share(spark):
    # Made-up charts: A leads globally and in Poland, B only abroad, C only in Poland.
    rows = [
        ("pl", W1, 1, "A", "a", "1", 50), ("pl", W1, 2, "C", "c", "3", 40), ("de", W1, 1, "B", "b", "2", 80),
        ("pl", W2, 1, "C", "c", "3", 45), ("pl", W2, 2, "A", "a", "1", 44), ("de", W2, 1, "B", "b", "2", 70),
    ]
    chart = _chart(spark, rows)
    overlap = {r.artist: r for r in rankings.global_local_overlap(chart, "pl", n=2).collect()}
    assert set(overlap) == {"A"}  # global top two: B, A; Polish top two: A, C
    assert overlap["A"].global_rank == 2 and overlap["A"].local_rank == 1
    share = {r.artist: (r.weeks, r.percent) for r in rankings.number_one_share(chart, "pl").collect()}
    assert share == {"A": (1, pytest.approx(50.0)), "C": (1, pytest.approx(50.0))}


def test_seasonal_artists_count_each_song_once(spark):
    # Made-up songs: A has two December songs (one charted for two weeks) and one that isn't.
    rows = [
        (W1, "a", "A", 12, 50, 90, 100, 90.0), (W2, "a", "A", 12, 40, 90, 100, 90.0),
        (W1, "b", "A", 12, 30, 30, 60, 50.0), (W1, "c", "A", 12, 49, 49, 100, 49.0), (W1, "d", "B", 12, 200, 200, 200, 100.0),
    ]
    shares = spark.createDataFrame(
        rows,
        "week date, track_name string, artist string, month int, streams bigint, month_streams bigint, total bigint,"
        "percent double",
    )
    got = [tuple(r) for r in seasonal.seasonal_artists(shares).orderBy("rank").collect()]
    assert got == [(1, "B", 1, 200, 200), (2, "A", 2, 120, 160)]


def test_song_streams_by_popularity(spark):
    # Made-up songs: two of popularity 40 with 30 and 10 streams, one uncounted, one without metadata.
    chart = _chart(spark, [
        ("pl", W1, 1, "A", "a", "1", 10), ("de", W2, 1, "A", "a", "1", 20), ("pl", W1, 2, "B", "b", "2", 10),
        ("pl", W1, 3, "C", "c", "3", None), ("pl", W1, 4, "D", "d", "4", 7), ("pl", W1, 5, "E", "e", None, 9),
    ])
    tracks = spark.createDataFrame([("1", 40), ("2", 40), ("3", 50)], "track_id string, popularity int")
    got = {tuple(r) for r in audio.song_streams_by_popularity(chart, tracks).collect()}
    assert got == {(40, 2, 40, 20.0), (50, 1, None, None), (None, 1, 7, 7.0)}


def test_time_to_top_by_country(spark):
    # Made-up chart: x needs 7 days to reach number one, y starts there; z only reaches the top five.
    chart = _chart(spark, [
        ("pl", W1, 2, "A", "x", "x", 1), ("pl", W2, 1, "A", "x", "x", 1), ("pl", W1, 1, "A", "y", "y", 1),
        ("pl", W1, 6, "A", "z", "z", 1), ("pl", W2, 5, "A", "z", "z", 1),
    ])
    tracks = spark.createDataFrame([("x", "2020-01-01", 2020)], "track_id string, release_date string, release_year int")
    got = {tuple(r) for r in lifecycle.time_to_top_by_country(chart, tracks).collect()}
    assert got == {("pl", 1, 2, 3.5, 9.0), ("pl", 5, 3, 0.0, 2.0)}


def test_country_lead_lag(spark):
    # Made-up debuts: Poland charts x a week before Germany; both chart y in the same week.
    chart = _chart(spark, [
        ("pl", W1, 1, "A", "x", "x", 1), ("de", W2, 1, "A", "x", "x", 1), ("de", W1, 2, "A", "y", "y", 1),
        ("pl", W1, 2, "A", "y", "y", 1), ("fr", W1, 1, "A", "z", "z", 1),
    ])
    got = {tuple(r) for r in lifecycle.country_lead_lag(chart).collect()}
    assert got == {("pl", "de", 2, 0.5, 1, 0), ("de", "pl", 2, -0.5, 0, 1)}


def test_chart_overlap_of_two_countries(spark):
    # Made-up charts: {x, y} and {y, z} share one of three tracks in the first week, none in the second.
    chart = _chart(spark, [
        ("pl", W1, 1, "A", "x", "x", 1), ("pl", W1, 2, "A", "y", "y", 1), ("pl", W1, 3, "A", "y", "y", 1),
        ("de", W1, 1, "A", "y", "y", 1), ("de", W1, 2, "A", "z", "z", 1), ("pl", W2, 1, "A", "x", "x", 1),
        ("de", W2, 1, "A", "z", "z", 1), ("fr", W2, 1, "A", "v", "v", 1), ("fr", W1, 1, "A", "x", None, 1),
    ])
    got = {tuple(r[:2]): tuple(r[2:]) for r in overlap.chart_overlap(overlap.track_countries(chart)).collect()}
    assert got == {("de", "pl"): (2, pytest.approx(100 / 6), 1), ("de", "fr"): (1, 0.0, 0), ("fr", "pl"): (1, 0.0, 0)}


def test_quantiles_of_groups_with_copies_and_gaps(spark):
    # Made-up values: a long skewed group, one with copies, one of NULLs only and one without a name.
    values = [("long", float(i * i)) for i in range(1001)] + [("copies", v) for v in (1.0, 1.0, 1.0, 4.0)]
    values += [("none", None), (None, 2.0), (None, 3.0), (None, None)]
    found = stats.exact_quantiles(spark.createDataFrame(values, "name string, v double"), ["name"], "v", {"q1": 0.25, "median": 0.5, "q9": 0.9})
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert got["long"] == (1001, pytest.approx(sum(i * i for i in range(1001)) / 1001), 62500.0, 250000.0, 810000.0)
    assert got["copies"] == (4, 1.75, 1.0, 1.0, pytest.approx(3.1))
    assert got["none"] == (0, None, None, None, None)
    assert got[None] == (2, 2.5, 2.25, 2.5, pytest.approx(2.9))
