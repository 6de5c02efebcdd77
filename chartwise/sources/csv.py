"""Headed CSV files of the chart, written and read back without loss.

Fields holding a comma, a double quote or a line break are enclosed in double
quotes with inner quotes doubled; blanks around values are kept, and an empty
unquoted field stands for NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.sources.schemas import CHART

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_chart_csv(chart: DataFrame, path: str) -> None:
    """Write the chart as headed CSV files in the folder ``path`` (replacing it)."""
    chart.select(*CHART.fieldNames()).write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_chart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read chart CSV files written by ``write_chart_csv`` with the chart's types."""
    # Only a field without quotes is NULL; no text equals this marker, so "" stays an empty text.
    return spark.read.schema(CHART).options(**_OPTIONS).options(multiLine="true", nullValue="\x00").csv(path)
