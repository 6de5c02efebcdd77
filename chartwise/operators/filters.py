"""Row filters, calendar columns and sampling used across the analyses.

All are narrow transformations: no shuffle, and predicates on scanned columns
reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_chart(
    chart: DataFrame,
    countries: Sequence[str] | None = None,
    position: int | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Chart rows of some countries, one position and an inclusive week range."""
    rows = chart
    if countries is not None:
        rows = rows.where(F.col("country").isin(list(countries)))
    if position is not None:
        rows = rows.where(F.col("position") == position)
    if start is not None:
        rows = rows.where(F.col("week") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("week") <= F.lit(end).cast("date"))
    return rows


def filter_release_years(df: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with a known release year (0 and NULL mean unknown) within [lo, hi]."""
    y = F.col("release_year")
    rows = df.where(y.isNotNull() & (y != 0))
    if lo is not None:
        rows = rows.where(y >= lo)
    if hi is not None:
        rows = rows.where(y <= hi)
    return rows


def filter_genres(df: DataFrame, names: Sequence[str] = (), contains: str | None = None, column: str = "genre") -> DataFrame:
    """Rows with a known genre that is one of ``names`` or contains ``contains``.

    With neither given, every row with a known genre is kept.
    """
    g = F.col(column)
    rows = df.where(g.isNotNull())
    if not names and contains is None:
        return rows
    cond = F.lit(False)
    if names:
        cond = cond | g.isin(list(names))
    if contains is not None:
        cond = cond | g.contains(contains)
    return rows.where(cond)


def filter_min_share(shares: DataFrame, above: float = 0.5, column: str = "percent") -> DataFrame:
    """Groups whose share is strictly above ``above`` percent; shares are not renormalised."""
    return shares.where(F.col(column) > F.lit(above))


def filter_pairs(pairs: DataFrame, unordered: bool = False, a: str = "country_a", b: str = "country_b") -> DataFrame:
    """Drop self pairs; with ``unordered`` keep one of each pair (a > b)."""
    rows = pairs.where(F.col(a) != F.col(b))
    return rows.where(F.col(a) > F.col(b)) if unordered else rows


def calendar_columns(df: DataFrame, column: str = "week") -> DataFrame:
    """Add the calendar ``year`` and ``month`` of a date column; a week belongs to
    the month of the date that labels it."""
    return df.withColumns({"year": F.year(column), "month": F.month(column)})


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int | None = None, key: Sequence[str] | None = None) -> DataFrame:
    """A Bernoulli sample: each row kept independently with probability ``fraction``.

    With ``key`` the choice is a hash of those columns instead of a random
    draw, so the same keys are sampled on every run and by any engine that
    computes the same hash.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets))
    return df.where(h < F.lit(int(round(fraction * buckets))))
