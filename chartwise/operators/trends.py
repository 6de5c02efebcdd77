"""Streams over time: weekly totals by country and continent, next to user counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators.common import percent, with_continent


def weekly_streams(chart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total streams per week (and per ``by`` columns); NULL streams add nothing."""
    return chart.groupBy("week", *by).agg(F.sum("streams").alias("streams"))


def continent_weekly_streams(chart: DataFrame, countries: DataFrame) -> DataFrame:
    """Total streams per week and continent; unknown countries form a NULL continent.

    The broadcast lookup tags rows where they are read, so a single aggregate
    (combined on the map side) gives the totals.
    """
    return (
        with_continent(chart.select("week", "country", "streams"), countries)
        .groupBy("week", "continent")
        .agg(F.sum("streams").alias("streams"))
    )


def user_metrics(users: DataFrame, since: str = "2016-12-23") -> DataFrame:
    """Quarterly users in units (not millions), premium percent, from ``since`` on."""
    mau = F.lit(1_000_000.0) * F.col("mau")
    premium = F.lit(1_000_000.0) * F.col("mau_premium")
    return users.where(F.col("date") >= F.lit(since).cast("date")).select(
        "date",
        mau.alias("mau"),
        premium.alias("mau_premium"),
        percent(premium, mau).alias("premium_percent"),
    )


def streams_vs_users(weekly: DataFrame, users: DataFrame) -> DataFrame:
    """Each week's streams with the latest user counts dated on or before it.

    An as-of lookup: quarters get a validity interval [date, next date) and
    the weekly series is range-joined to them. The quarterly table has one row
    per quarter (four a year), so it is broadcast.
    """
    w = Window.orderBy("date")  # over a few dozen quarterly rows
    intervals = users.select(
        F.col("date").alias("quarter_date"),
        F.lead("date").over(w).alias("_until"),
        "mau",
        "mau_premium",
        "premium_percent",
    )
    cond = (F.col("week") >= F.col("quarter_date")) & (
        F.col("_until").isNull() | (F.col("week") < F.col("_until"))
    )
    return weekly.join(F.broadcast(intervals), cond, "left").select(
        "week", "streams", "quarter_date", "mau", "mau_premium", "premium_percent"
    )
