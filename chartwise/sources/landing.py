"""Readers for files as they land: chart CSVs and one-object metadata JSON files.

Chart files are named ``{country}_{period}.csv``. A raw download has a preamble
line, a header and five columns (position, title, artist, streams, url); an
annotated file has a header and three more columns (track id, country, date). Both may
lie in one folder. The rows get the landed-row schema with the file's name and
modification time, so the compaction jobs treat them like the landed table: preamble,
header and HTML error lines fail the position check and are quarantined.

Readers take ``spark.read`` or ``spark.readStream`` where they serve jobs and streams alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamReader
from pyspark.sql.types import StructType

from chartwise.functions.text import track_id_from_url
from chartwise.operators.compaction import file_country, file_period
from chartwise.sources.schemas import CHART_CSV_FIELDS, LANDED_ARTIST, LANDED_CHART, LANDED_TRACK

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "header": "false",
    "recursiveFileLookup": "true",
}

_OPEN_COST = "spark.sql.files.openCostInBytes"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def small_files(spark: SparkSession, open_cost: int = 16 * 1024) -> Iterator[None]:
    """Within this block, jobs put thousands of small files into one task instead of a few dozen.

    Spark packs files by size and counts several megabytes for opening each, which
    would give a million one-object files tens of thousands of tasks. It also looks up
    each file of a stream's batch, and each folder, in a task of its own, up to 10,000; here a few
    tasks per core share them.
    """
    settings = {_OPEN_COST: str(open_cost), _LISTING_TASKS: str(4 * spark.sparkContext.defaultParallelism)}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def read_chart_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Every line of the chart files below ``path``, raw or annotated, as a landed row.

    What a raw download lacks comes from its file's name and the URL. Empty fields
    are NULL, and doubled quotes inside quoted fields are read as one quote, so titles
    with quotes, commas and line breaks keep their columns.
    """
    lines = reader.schema(", ".join(f"{c} string" for c in CHART_CSV_FIELDS)).options(**_CSV_OPTIONS).csv(path)
    # Files written with CRLF line ends leave the CR on the last field.
    url, date = (F.regexp_replace(c, "\r$", "") for c in ("url", "date"))
    named = lines.withColumns({"file_name": F.col("_metadata.file_name"), "landed_at": F.col("_metadata.file_modification_time")})
    return named.withColumns(
        {
            "url": url,
            "track_id": F.coalesce("track_id", track_id_from_url(url)),
            "country": F.coalesce("country", file_country()),
            "date": F.coalesce(date, F.substring(file_period(), 1, 10)),
        }
    ).select(*LANDED_CHART.fieldNames())


def scan_raw_charts(spark: SparkSession, path: str) -> DataFrame:
    """Chart files as landed rows, preamble and header lines included."""
    return read_chart_files(spark.read, path)


def scan_chart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Annotated chart files as landed rows, without their header lines."""
    return read_chart_files(spark.read, path).where(~F.col("position").eqNullSafe(CHART_CSV_FIELDS[0]))


def read_entity_files(reader: DataFrameReader | DataStreamReader, path: str, schema: StructType) -> DataFrame:
    """One-object JSON files below ``path`` with the given schema, missing keys being NULL, and their ``file_name``.

    A file that holds no JSON object gives a row of NULLs.
    """
    rows = reader.schema(schema).option("multiLine", "true").option("recursiveFileLookup", "true").json(path)
    return rows.withColumn("file_name", F.col("_metadata.file_name"))


def scan_track_files(spark: SparkSession, path: str) -> DataFrame:
    """One-object JSON track files with the landed track schema."""
    return read_entity_files(spark.read, path, LANDED_TRACK).drop("file_name")


def scan_artist_files(spark: SparkSession, path: str) -> DataFrame:
    """One-object JSON artist files with the landed artist schema."""
    return read_entity_files(spark.read, path, LANDED_ARTIST).drop("file_name")


def scan_user_counts_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Quarterly user counts from ``date;mau;mau_premium`` text files."""
    return (
        spark.read.schema("date date, mau double, mau_premium double")
        .option("header", "true")
        .option("sep", sep)
        .csv(path)
    )
