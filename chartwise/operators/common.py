"""Helpers shared by the analysis operators: shares, top-k, lookups, ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as double; NULL when ``den`` is NULL or 0."""
    n = num.cast("double")
    d = den.cast("double")
    if scale != 1.0:
        n = F.lit(scale) * n
    return F.when(d != F.lit(0.0), n / d)


def percent(num: Column, den: Column) -> Column:
    """``100 * num / den``; NULL when ``den`` is NULL or 0."""
    return ratio(num, den, 100.0)


def share_of(df: DataFrame, value: str, by: Sequence[str], name: str = "percent") -> DataFrame:
    """Add ``name`` = percent of ``value`` within its ``by`` group.

    The group total is a window sum, so each group must stay small; callers
    use it on aggregated rows (for example artists of one week).
    """
    w = Window.partitionBy(*by)
    return df.withColumn(name, percent(F.col(value), F.sum(value).over(w)))


def top_n(df: DataFrame, n: int, order: Sequence[Column], by: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """First ``n`` rows by ``order``, numbered 1..n in ``rank``; per ``by`` group if given.

    Per-group cuts become a ``WindowGroupLimit`` that keeps only the first
    ``n`` rows of each group on the map side, so a hot group is cut before it
    is shuffled. A global cut is a ``TakeOrderedAndProject`` over at most
    ``n`` rows per partition.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)
    limited = df.orderBy(*order).limit(n)
    # At most n rows remain, so one ordered window over them is cheap.
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def with_continent(
    df: DataFrame,
    countries: DataFrame,
    on: str = "country",
    how: str = "left",
    name_col: str = "country_name",
    continent_col: str = "continent",
) -> DataFrame:
    """Attach the country name and continent by case-insensitive country code.

    The lookup holds one row per country code (a list bounded by the world's
    countries), so it is broadcast and the fact side is never shuffled for it.
    """
    lookup = countries.select(
        F.upper("country_code").alias("_code"),
        F.col("country_name").alias(name_col),
        F.col("continent").alias(continent_col),
    )
    return df.join(F.broadcast(lookup), F.upper(F.col(on)) == F.col("_code"), how).drop("_code")
