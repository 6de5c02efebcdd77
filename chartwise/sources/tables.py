"""Readers for the landed and lookup tables under one root folder.

Each table is one Parquet dataset ``{root}/{name}.parquet`` read with its
declared schema; Catalyst then prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.sources import schemas

_SCHEMAS = {
    "chart_rows": schemas.LANDED_CHART,
    "tracks": schemas.LANDED_TRACK,
    "artists": schemas.LANDED_ARTIST,
    "api_responses": schemas.API_RESPONSE,
    "index_pages": schemas.INDEX_PAGE,
    "countries": schemas.COUNTRY,
    "borders": schemas.BORDER_VERTEX,
    "user_counts": schemas.USER_COUNT,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table under ``root`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(root, name))


def chart_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_rows")


def landed_tracks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracks")


def landed_artists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "artists")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def index_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_pages")


def countries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "countries")


def borders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "borders")


def user_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_counts")
