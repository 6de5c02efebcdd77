"""Readers for landed files, and the variant parameters of the audio operators."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os

import pytest

from chartwise.operators import audio, compaction, similarity
from chartwise.sources import landing
from chartwise.sources.schemas import CHART, CHART_CSV_FIELDS, TRACK


def _write_csv(path: str, rows, preamble: str | None = None, header=None) -> None:
    with open(path, "w", newline="", encoding="utf-8") as fh:
        if preamble is not None:
            fh.write(preamble + "\n")
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, doublequote=True)
        if header:
            w.writerow(header)
        w.writerows(rows)


def test_annotated_chart_csv(spark, tmp_path):
    # Made-up annotated chart file with a quoted title holding a comma and quotes.
    folder = tmp_path / "annotated"
    folder.mkdir()
    rows = [
        ["1", 'Say "yes", now', "Artist, The", "1000", "https://open.music.example/track/abc", "abc", "pl", "2020-01-03"],
        ["2", "Zwykła piosenka ", " Zespół", "n/a", "def", "def", "pl", "2020-01-03"],
    ]
    _write_csv(str(folder / "pl_2020-01-03--2020-01-10.csv"), rows, header=CHART_CSV_FIELDS)
    got = landing.scan_chart_csv(spark, str(folder)).collect()
    assert [r.track_name for r in sorted(got)] == ['Say "yes", now', "Zwykła piosenka "]
    assert {r.file_name for r in got} == {"pl_2020-01-03--2020-01-10.csv"}
    chart = compaction.clean_chart(landing.scan_chart_csv(spark, str(folder))).collect()
    assert sorted((r.position, r.streams) for r in chart) == [(1, 1000), (2, None)]


def test_raw_download_takes_names_and_rejects_preamble(spark, tmp_path):
    # Made-up raw download: a preamble line, a header, then the chart lines.
    folder = tmp_path / "raw"
    folder.mkdir()
    rows = [["1", "Song", "Singer", "500", "https://open.music.example/track/t1"], ["2", "Other", "Band", "400", "t2"]]
    _write_csv(str(folder / "de_2019-05-03--2019-05-10.csv"), rows, preamble="Note: made-up chart",
               header=["Position", "Track Name", "Artist", "Streams", "URL"])
    raw = landing.scan_raw_charts(spark, str(folder))
    chart = {r.position: r for r in compaction.clean_chart(raw).collect()}
    assert set(chart) == {1, 2}
    assert chart[1].track_id == "t1" and chart[2].track_id == "t2"
    assert chart[1].country == "de" and chart[1].week == dt.date(2019, 5, 3)
    reasons = [r.reason for r in compaction.chart_rejects(raw).collect()]
    assert reasons == ["bad_position", "bad_position"]
    scan = compaction.landing_scan(raw).first()
    assert scan.rows == 4 and scan.usable == 2 and scan.status == "ok"


def test_entity_json_files(spark, tmp_path):
    # Made-up one-object track files; the second lacks the audio fields.
    folder = tmp_path / "tracks"
    folder.mkdir()
    objs = [
        {"item_id": "a", "danceability": 0.5, "key": 3, "album_name": "X (Live)", "album_release_date": "2001",
         "album_release_year": 2001, "track_duration_ms": 1000, "track_explict": False, "track_popularity": 10,
         "track_artist_id": "r1"},
        {"item_id": "b", "album_name": "Y", "album_release_date": "0000", "album_release_year": 0,
         "track_duration_ms": 5, "track_explict": True, "track_popularity": 3, "track_artist_id": "r2"},
    ]
    for i, o in enumerate(objs):
        with open(os.path.join(folder, f"{i}.json"), "w") as fh:
            json.dump(o, fh, indent=2)
    got = {r.track_id: r for r in compaction.compact_tracks(landing.scan_track_files(spark, str(folder))).collect()}
    assert got["a"].danceability == 0.5 and got["a"].key == 3
    assert got["b"].danceability is None and got["b"].release_year == 0


def _track(track_id, energy):
    values = dict.fromkeys(TRACK.fieldNames())
    values.update(track_id=track_id, artist_id="x", album_name="A", release_date="2000", release_year=2000,
                  duration_ms=1, explicit=False, popularity=50, energy=energy)
    return tuple(values[n] for n in TRACK.fieldNames())


def test_weighted_features_examples_and_renormalize(spark):
    # Made-up chart: 70 streams of a track with energy 0.8 and 30 of a track without metadata.
    d = dt.date(2020, 1, 3)
    chart = spark.createDataFrame(
        [("pl", d, 1, "A", "a", "t1", 70), ("pl", d, 2, "B", "b", "t9", 30),
         ("de", d, 1, "A", "a", "t1", 60), ("de", d, 2, "C", "c", "t2", 40)],
        CHART,
    )
    tracks = spark.createDataFrame([_track("t1", 0.8), _track("t2", 0.4)], TRACK)
    default = {r.country: r.energy for r in audio.weighted_features(chart, tracks).collect()}
    assert default["pl"] == pytest.approx(0.56) and default["de"] == pytest.approx(0.64)
    renorm = {r.country: r.energy for r in audio.weighted_features(chart, tracks, renormalize=True).collect()}
    assert renorm["pl"] == pytest.approx(0.8) and renorm["de"] == pytest.approx(0.64)
    per_track = {r.popularity: r.mean_streams for r in audio.streams_by_popularity(chart, tracks, "track_total").collect()}
    assert per_track[50] == pytest.approx((130 + 40) / 2) and per_track[None] == pytest.approx(30)


def test_zscore_similarity_is_symmetric_and_bounded(spark, root):
    from chartwise.plans import audio as audio_jobs
    from chartwise.sources import tables

    profiles = audio_jobs.country_profile(spark, root)
    sims = similarity.country_similarity(profiles, tables.countries(spark, root), scale="zscore").collect()
    got = {(r.country_a, r.country_b): r.similarity for r in sims}
    assert got
    for (a, b), s in got.items():
        assert -1 - 1e-12 <= s <= 1 + 1e-12
        assert s == pytest.approx(got[(b, a)])


def test_chart_weights_sum_to_one(spark, root):
    from chartwise.plans import ingest

    weights = audio.chart_weights(ingest.clean_chart(spark, root))
    sums = weights.groupBy("country", "week").agg({"factor": "sum"}).collect()
    assert sums
    for r in sums:
        if r[2] is not None:
            assert r[2] == pytest.approx(1.0)


def test_compact_metadata_writes_both(spark, small_root, tmp_path):
    from chartwise.plans import ingest

    tracks, artists = ingest.compact_metadata(spark, small_root, str(tmp_path / "meta"), files=2)
    assert tracks.count() == ingest.compacted_tracks(spark, small_root).count()
    assert artists.count() == ingest.compacted_artists(spark, small_root).count()


def test_featureless_week_scores_zero(spark):
    # Made-up chart whose only track has no metadata.
    d = dt.date(2020, 1, 3)
    chart = spark.createDataFrame([("pl", d, 1, "A", "a", "none", 70)], CHART)
    tracks = spark.createDataFrame([_track("t1", 0.8)], TRACK)
    row = audio.weighted_features(chart, tracks).first()
    assert row.energy == 0.0 and row.tempo == 0.0
    assert audio.weighted_features(chart, tracks, renormalize=True).first().energy is None


def test_user_counts_csv(spark, tmp_path):
    from chartwise.operators import trends

    # Made-up quarterly counts in millions, one quarter without a premium count.
    path = tmp_path / "users.csv"
    path.write_text("date;mau;mau_premium\n2016-12-31;155.8;60.7\n2017-03-31;168.0;\n", encoding="utf-8")
    users = landing.scan_user_counts_csv(spark, str(path))
    got = {r.date: r for r in trends.user_metrics(users).collect()}
    assert got[dt.date(2016, 12, 31)].mau == pytest.approx(155_800_000.0)
    assert got[dt.date(2016, 12, 31)].premium_percent == pytest.approx(100 * 60.7 / 155.8)
    assert got[dt.date(2017, 3, 31)].mau_premium is None and got[dt.date(2017, 3, 31)].premium_percent is None
