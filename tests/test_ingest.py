"""Ingest jobs against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from chartwise.operators import compaction as ops
from chartwise.plans import ingest
from chartwise.sources import tables
from tests.helpers import assert_same_rows, duck_views


def test_clean_chart_matches_sql(spark, root, duck):
    assert_same_rows(ingest.clean_chart(spark, root), duck, ingest.CLEAN_CHART_SQL)


def test_clean_chart_on_odd_rows(spark, odd_root, duck_odd):
    rows = assert_same_rows(ingest.clean_chart(spark, odd_root), duck_odd, ingest.CLEAN_CHART_SQL)
    keys = [(r[0], r[1], r[2]) for r in rows]
    assert len(keys) == len(set(keys))


def test_chart_rejects_account_for_every_latest_row(spark, odd_root, duck_odd):
    raw = tables.chart_rows(spark, odd_root)
    rejects = ops.chart_rejects(raw)
    assert_same_rows(rejects, duck_odd, ingest.CHART_REJECTS_SQL)
    latest = ops.latest_deliveries(raw).count()
    assert ops.clean_chart(raw).count() + rejects.count() == latest


def test_landing_scan_matches_sql(spark, odd_root, duck_odd, root, duck):
    assert_same_rows(ingest.chart_landing_scan(spark, odd_root), duck_odd, ingest.CHART_LANDING_SCAN_SQL)
    assert_same_rows(ingest.chart_landing_scan(spark, root), duck, ingest.CHART_LANDING_SCAN_SQL)


def test_compaction_writes_and_reads_back(spark, root, duck):
    written = ingest.chart_compaction(spark, root)
    assert_same_rows(written, duck, ingest.CLEAN_CHART_SQL)


def test_chart_rejects_job(spark, root, duck):
    assert_same_rows(ingest.chart_rejects(spark, root), duck, ingest.CHART_REJECTS_SQL)


def test_track_and_artist_compaction(spark, odd_root, duck_odd):
    assert_same_rows(ingest.track_metadata_compaction(spark, odd_root), duck_odd, ingest.COMPACTED_TRACKS_SQL)
    assert_same_rows(ingest.artist_metadata_compaction(spark, odd_root), duck_odd, ingest.COMPACTED_ARTISTS_SQL)


def test_worklist_and_gaps(spark, root, duck):
    assert_same_rows(ingest.chart_track_worklist(spark, root), duck, ingest.CHART_TRACK_WORKLIST_SQL)
    assert_same_rows(ingest.metadata_gap_report(spark, root), duck, ingest.METADATA_GAP_REPORT_SQL)


def test_compaction_ignores_row_order_and_copies(spark, small_root):
    raw = tables.chart_rows(spark, small_root)
    doubled = raw.unionByName(raw).repartition(7)
    a = sorted(ops.clean_chart(raw).collect())
    b = sorted(ops.clean_chart(doubled).collect())
    assert a == b


def test_later_delivery_replaces_earlier(spark):
    # Made-up rows for the test: one file delivered twice with a revised count.
    from chartwise.sources.schemas import LANDED_CHART
    import datetime as dt

    t1 = dt.datetime(2020, 1, 4, 10, 0)
    t2 = dt.datetime(2020, 2, 1, 10, 0)
    name = "pl_2020-01-03--2020-01-10.csv"
    rows = [
        ("1", "Song", "Artist", "100", "u", "id1", "pl", "2020-01-03", name, t1),
        ("2", "Other", "Artist", "50", "u", "id2", "pl", "2020-01-03", name, t1),
        ("1", "Song", "Artist", "120", "u", "id1", "pl", "2020-01-03", name, t2),
        ("<html>", None, None, None, None, None, None, None, "de_2020-01-03--2020-01-10.csv", t1),
        ("1", " padded ", "Artist", "n/a", "u", "id3", "gb", "2020-01-03", "gb_2020-01-03--2020-01-10.csv", t1),
    ]
    raw = spark.createDataFrame(rows, LANDED_CHART)
    chart = {(r.country, r.position): r for r in ops.clean_chart(raw).collect()}
    assert set(chart) == {("pl", 1), ("gb", 1)}
    assert chart[("pl", 1)].streams == 120
    assert chart[("gb", 1)].streams is None and chart[("gb", 1)].track_name == " padded "
    scan = {r.file_name: r for r in ops.landing_scan(raw).collect()}
    assert scan[name].deliveries == 2 and scan[name].rows == 1 and scan[name].status == "ok"
    assert scan["de_2020-01-03--2020-01-10.csv"].status == "reject"
    assert scan[name].week.isoformat() == "2020-01-03" and scan[name].period == "2020-01-03--2020-01-10"
    reasons = {r.reason for r in ops.chart_rejects(raw).collect()}
    assert reasons == {"not_country"}
    assert raw.where(F.col("country") == "pl").count() == 3


def test_duck_views_cover_tables(odd_root):
    con = duck_views(odd_root)
    names = {r[0] for r in con.execute("SELECT table_name FROM information_schema.tables").fetchall()}
    assert {"chart_rows", "tracks", "artists", "countries", "borders"} <= names


def test_landing_scan_names_without_parts(spark):
    # Made-up landed rows of oddly named files.
    import datetime as dt

    from chartwise.sources.schemas import LANDED_CHART

    t = dt.datetime(2020, 1, 4)
    rows = [
        ("1", "S", "A", "5", "u", "i", "pl", "2020-01-03", "pl_2020-01-03--2020-01-10", t),
        ("1", "S", "A", "5", "u", "i", "pl", "2020-01-03", "nounderscore.csv", t),
        ("x", None, None, None, None, None, None, None, "de_not-a-date.csv", t),
    ]
    scan = {r.file_name: r for r in ops.landing_scan(spark.createDataFrame(rows, LANDED_CHART)).collect()}
    a = scan["pl_2020-01-03--2020-01-10"]
    assert (a.country, a.period, a.week.isoformat(), a.status) == ("pl", "2020-01-03--2020-01-10", "2020-01-03", "ok")
    b = scan["nounderscore.csv"]
    assert b.country == "nounderscore.csv" and b.period is None and b.week is None
    c = scan["de_not-a-date.csv"]
    assert (c.country, c.period, c.week, c.usable, c.status) == ("de", "not-a-date", None, 0, "reject")
