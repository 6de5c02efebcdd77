"""Chart concentration: how the streams of a chart spread over its positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators.common import share_of
from chartwise.operators.stats import box_stats


def position_share(chart: DataFrame) -> DataFrame:
    """Each position's percent of a country's yearly chart streams.

    The percent window spans one country-year's positions (one chart deep).
    """
    per = chart.groupBy("country", F.year("week").alias("year"), "position").agg(F.sum("streams").alias("streams"))
    return share_of(per, "streams", ["country", "year"]).select("country", "year", "position", "streams", "percent")


def position_concentration(shares: DataFrame) -> DataFrame:
    """Mean share per position and its running total over positions 1..p.

    The running total is one ordered window over one row per position, a
    set bounded by the chart depth.
    """
    per = shares.groupBy("position").agg(F.avg("percent").alias("mean_percent"))
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("position", "mean_percent", F.sum("mean_percent").over(w).alias("cumulative"))


def position_box_stats(shares: DataFrame) -> DataFrame:
    """Box-plot numbers of the yearly share held by each position."""
    return box_stats(shares, ["position"], "percent")


def position_stream_band(chart: DataFrame) -> DataFrame:
    """Mean streams per position with a band of one sample standard deviation."""
    per = chart.where(F.col("streams").isNotNull()).groupBy("position").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("streams").cast("double")).alias("mean"),
        F.stddev_samp(F.col("streams").cast("double")).alias("sd"),
    )
    return per.select(
        "position", "n", "mean", "sd", (F.col("mean") - F.col("sd")).alias("lower"), (F.col("mean") + F.col("sd")).alias("upper")
    )
