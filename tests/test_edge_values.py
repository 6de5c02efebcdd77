"""Values at the edge of what the landed files may hold; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from chartwise.functions.text import track_id_from_url
from chartwise.operators import compaction
from chartwise.sources.csv import read_chart_csv, write_chart_csv
from chartwise.sources.schemas import CHART


def test_digits_before_a_line_break_are_no_number(spark):
    rows = spark.createDataFrame([("12\n", "5\n", "2020-01-03\n"), ("12", "5", "2020-01-03")], "position string, streams string, date string")
    parsed = rows.selectExpr(f"{compaction._POSITION_INT_SQL} AS p", f"{compaction._STREAMS_INT_SQL} AS s", f"{compaction._WEEK_SQL} AS w").collect()
    assert {tuple(r) for r in parsed} == {(None, None, None), (12, 5, date(2020, 1, 3))}


def test_chart_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    columns = [F.lit(text).cast(f.dataType).alias(f.name) if f.dataType.simpleString() == "string" else F.lit(None).cast(f.dataType).alias(f.name) for text in ("", None) for f in CHART.fields]
    half = len(CHART.fields)
    chart = spark.range(1).select(columns[:half]).union(spark.range(1).select(columns[half:]).withColumn(CHART.fieldNames()[0], columns[0]))
    write_chart_csv(chart, str(tmp_path / "chart"))
    assert sorted(map(str, read_chart_csv(spark, str(tmp_path / "chart")).collect())) == sorted(map(str, chart.collect()))


def test_track_id_follows_the_prefix(spark):
    assert spark.range(1).select(track_id_from_url(F.lit("https://x/abc"), "https://x/")).first()[0] == "abc"
