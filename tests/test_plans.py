"""Plan shapes: no Python evaluation, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from chartwise.operators import compaction
from chartwise.plans import audio, charts, genres, seasonal
from chartwise.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _jobs():
    for module in (charts, genres, audio, seasonal):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and name not in {"country_distance_table", "read_distance_csv"}:
                yield name, fn


JOBS = sorted(_jobs())


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_stays_in_the_jvm(spark, small_root, name, job):
    text = plan_text(job(spark, small_root))
    for node in PYTHON_NODES:
        assert node not in text, f"{name} evaluates Python: {node}"
    assert "CartesianProduct" not in text, f"{name} has a Cartesian product"


@pytest.mark.parametrize(
    "job",
    [charts.top_artists_in_country, charts.artist_weekly_share, charts.leader_history, charts.number_one_share],
    ids=lambda j: j.__name__,
)
def test_country_filter_reaches_the_scan(spark, small_root, job):
    assert "EqualTo(country,pl)" in plan_text(job(spark, small_root))


def test_filtered_compaction_equals_filtering_after(spark, odd_root):
    raw = tables.chart_rows(spark, odd_root)
    whole = compaction.clean_chart(raw)
    for countries, weeks in ((["pl"], None), (["de", "jp"], ("2018-01-01", "2020-12-31")), (None, (None, "2016-06-30"))):
        part = compaction.clean_chart(raw, countries, weeks)
        expected = whole
        if countries:
            expected = expected.where(F.col("country").isin(countries))
        if weeks:
            start, end = weeks
            if start:
                expected = expected.where(F.col("week") >= F.lit(start).cast("date"))
            if end:
                expected = expected.where(F.col("week") <= F.lit(end).cast("date"))
        assert sorted(part.collect()) == sorted(expected.collect())


def test_pair_jobs_join_only_bounded_tables(spark, small_root):
    text = plan_text(audio.country_similarity(spark, small_root))
    assert "BroadcastNestedLoopJoin" in text  # the per-country profile table, broadcast
    assert "CartesianProduct" not in text


def test_top_k_per_group_is_cut_before_the_shuffle(spark, small_root):
    text = plan_text(charts.top_artists_by_continent(spark, small_root))
    assert "WindowGroupLimit" in text


def test_latest_delivery_needs_no_window_on_files(spark, small_root):
    text = plan_text(compaction.latest_deliveries(tables.chart_rows(spark, small_root)))
    assert "Window" not in text


def test_clean_chart_shuffles_whole_rows_once_and_cuts_them_before(spark, small_root):
    text = plan_text(compaction.clean_chart(tables.chart_rows(spark, small_root)))
    tree = text.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2
    # One exchange of rows by chart key, one of (file name, landing time) for the latest delivery.
    assert tree.count("- Exchange (") == 2


def test_position_filter_moves_below_the_chart_shuffle(spark, small_root):
    chart = compaction.clean_chart(tables.chart_rows(spark, small_root)).where("position = 1")
    below = plan_text(chart).split("WindowGroupLimit", 1)[1]
    assert "try_cast(position" in below and "as int) = 1" in below
