"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartwise.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's shared folder and read it from there.

    The copy cuts the lineage: losing an executor later repeats none of the work.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
