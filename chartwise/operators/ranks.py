"""Row numbers over a whole table, counted in parts so that no task holds all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.session import run_dir

_ROW_BITS = 33  # Spark's increasing ids count the rows of a partition in this many low bits


def with_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, 3... in the order of ``order``, over all rows.

    Rows are sorted into ranges, each numbered by itself and written once to the
    shared folder; the sizes of the ranges before it, one small row per range, give
    each range its first number. ``order`` must settle every tie that matters. An
    existing column called ``name`` is replaced.
    """
    part, row = (next(f"{stem}{i}" for i in range(len(df.columns) + 1) if f"{stem}{i}" not in df.columns) for stem in ("_part", "_row"))
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranges.withColumns(
        {part: F.spark_partition_id(), row: F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)}
    )
    path = run_dir(df.sparkSession, "row_numbers")
    numbered.write.parquet(path)
    written = df.sparkSession.read.schema(numbered.schema).parquet(path)
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    first = written.groupBy(part).count().select(part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("count"))
    offset = F.broadcast(first.withColumnRenamed("count", f"{row}_offset"))  # one row per range
    number = (F.col(f"{row}_offset") + F.col(row) + 1).alias(name)
    return written.join(offset, part).select(*[c for c in df.columns if c != name], number)
