"""Collection jobs against SQL, CSV round trips and sampling bounds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from chartwise.plans import collection as col
from chartwise.plans import ingest
from chartwise.sources.csv import read_chart_csv, write_chart_csv
from chartwise.sources.schemas import API_RESPONSE, CHART, INDEX_PAGE
from chartwise.sources.versions import current_table, replace_table
from tests.helpers import assert_same_rows

CASES = [
    (col.track_response_flattening, col.TRACK_RESPONSE_FLATTENING_SQL),
    (col.artist_response_flattening, col.ARTIST_RESPONSE_FLATTENING_SQL),
    (col.track_metadata_upsert, col.TRACK_METADATA_UPSERT_SQL),
    (col.merged_artists, col.ARTIST_METADATA_UPSERT_SQL),
    (col.chart_discovery, col.CHART_DISCOVERY_SQL),
    (col.missing_charts, col.MISSING_CHARTS_SQL),
    (col.chart_csv_export, col.CHART_CSV_EXPORT_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_root), duck_odd, sql)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up titles with quotes, commas, line breaks, padding and Unicode.
    rows = [
        ("pl", dt.date(2020, 1, 3), 1, "A, B", 'Say "hi", then go', "id1", 10),
        ("pl", dt.date(2020, 1, 3), 2, " padded ", "two\nlines", "id2", None),
        ("jp", dt.date(2020, 1, 3), 1, "アーティスト", '"', None, 5),
        ("de", dt.date(2020, 1, 3), 1, "Ärzte", "\\back\\slash", "id4", 7),
    ]
    df = spark.createDataFrame(rows, CHART)
    path = str(tmp_path / "chart_csv")
    write_chart_csv(df, path)
    back = read_chart_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_sample_size_within_bounds(spark, root):
    n = ingest.clean_chart(spark, root).count()
    got = col.chart_sample(spark, root).count()
    assert abs(got - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_sample_rows_are_chart_rows(spark, root):
    chart = ingest.clean_chart(spark, root)
    sample = col.chart_sample(spark, root, fraction=0.2, seed=7)
    assert sample.subtract(chart).count() == 0
    assert sample.count() == sample.dropDuplicates(["country", "week", "position"]).count()


def test_full_refresh_writes_every_table(spark, small_root, tmp_path):
    out = str(tmp_path / "refresh")
    counts = {r.table: r.rows for r in col.full_refresh(spark, small_root, out).collect()}
    assert set(counts) == {
        "offered_charts", "missing_charts", "chart", "chart_rejects", "metadata_gaps", "tracks", "artists",
    }
    assert counts["chart"] == ingest.clean_chart(spark, small_root).count()
    assert counts["tracks"] == col.merged_tracks(spark, small_root).count()


def test_compaction_honours_file_count_and_replaces(spark, small_root, tmp_path):
    out = str(tmp_path / "compacted")
    first = ingest.compact_charts(spark, small_root, out, files=3)
    assert len(first.inputFiles()) <= 3
    again = ingest.compact_charts(spark, small_root, out, files=2)
    assert len(again.inputFiles()) <= 2
    assert ingest.read_compacted_chart(spark, out).inputFiles() == again.inputFiles()
    assert sorted(first.collect()) == sorted(again.collect())


def test_a_failed_version_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        current_table(spark, path)
    for n in range(1, 12):
        replace_table(spark.range(n), path)
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_table(spark.range(50).selectExpr("if(id = 49, raise_error('stopped on purpose'), id) AS id"), path)
    assert current_table(spark, path).count() == 11
    assert replace_table(spark.range(3), path).count() == current_table(spark, path).count() == 3
