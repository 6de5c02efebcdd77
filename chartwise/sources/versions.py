"""Tables that are replaced as a whole at one stable location.

Every version of a table is a Parquet folder below the table's path. It counts
from the moment it is marked complete, so readers see either the old version or
the new one, and a job that fails leaves the old one in place. Older versions
stay readable for queries that still use them; removing them is up to the owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMPLETE = "_COMPLETE"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions of the table at ``path``, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(path, f"*/{COMPLETE}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in found)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it read back."""
    spark = df.sparkSession
    versions = complete_versions(spark, path)
    number = 1 + int(versions[-1].partition("-")[0]) if versions else 1
    version = f"{path}/{number:09d}-{uuid.uuid4().hex}"
    df.write.parquet(version)
    mark = spark._jvm.org.apache.hadoop.fs.Path(version, COMPLETE)
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()
    return spark.read.schema(df.schema).parquet(version)


def current_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/{versions[-1]}")
