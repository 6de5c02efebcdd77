"""Data-quality and breadth reports over the landed and clean chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators.compaction import file_country


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Quarantined rows and files per reason and per country named by the file.

    The country comes from the file name, so error pages (whose rows carry no
    country) are counted against the chart they replaced.
    """
    return rejects.groupBy("reason", file_country("file_name").alias("country")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_name").alias("files")
    )


def chart_depth(chart: DataFrame) -> DataFrame:
    """Rows per country and week of the clean chart, its deepest position and the
    number of positions missing above it (a truncated or gappy chart)."""
    return chart.groupBy("country", "week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("position").alias("max_position"),
        (F.max("position") - F.count(F.lit(1))).alias("missing_positions"),
    )


def artist_catalog_reach(chart: DataFrame) -> DataFrame:
    """Per artist: distinct charted tracks, countries and weeks, and total streams."""
    return chart.groupBy("artist").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("week").alias("weeks"),
        F.sum("streams").alias("streams"),
    )


def artist_country_debuts(chart: DataFrame) -> DataFrame:
    """Per artist and country: the first chart week and the best position that week.

    One aggregate (minimum of week then position) per artist and country,
    combined on the map side, so an artist with many rows never gathers in
    one task.
    """
    firsts = chart.groupBy("artist", "country").agg(F.min(F.struct("week", "position")).alias("_d"))
    return firsts.select("artist", "country", F.col("_d.week").alias("first_week"), F.col("_d.position").alias("first_position"))


def weekly_turnover(chart: DataFrame, days: int = 7) -> DataFrame:
    """Per country and week: positions, positions held by tracks that were not in
    that country's chart ``days`` earlier, and their percent.

    A week with no chart ``days`` earlier counts every track as new. The
    previous week is found by an equi-join on (country, track, week - days),
    keyed by track, so no group grows with the data.
    """
    rows = chart.where(F.col("track_id").isNotNull()).select("country", "week", "track_id")
    previous = rows.select(
        "country", "track_id", F.date_add("week", days).alias("week")
    ).distinct()
    flagged = chart.select("country", "week", "track_id").join(
        previous.withColumn("_seen", F.lit(True)), ["country", "track_id", "week"], "left"
    )
    per = flagged.groupBy("country", "week").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("_seen").isNull()).alias("new_positions"),
    )
    return per.select(
        "country",
        "week",
        "positions",
        "new_positions",
        (F.lit(100.0) * F.col("new_positions") / F.col("positions")).alias("new_percent"),
    )


def artist_market_spread(chart: DataFrame) -> DataFrame:
    """For each artist, the order in which countries first charted them and the
    days since the previous new market (NULL for the first).

    Built on ``artist_country_debuts``; the ordering window spans one artist's
    countries, a group bounded by the number of countries.
    """
    debuts = artist_country_debuts(chart)
    w = Window.partitionBy("artist").orderBy("first_week", "country")
    return debuts.select(
        "artist",
        "country",
        "first_week",
        F.row_number().over(w).alias("market_order"),
        F.datediff("first_week", F.lag("first_week").over(w)).alias("days_since_previous"),
    )


def track_longevity(chart: DataFrame, days: int = 7) -> DataFrame:
    """Per track and country: debut week, weeks charted and the longest run of
    consecutive chart weeks (weeks ``days`` apart).

    Runs are found as gaps and islands: a week's index minus its rank within
    the track's weeks is constant along a run. Both windows span one track's
    weeks in one country, a group bounded by the number of chart weeks.
    """
    weeks = chart.where(F.col("track_id").isNotNull()).select("track_id", "country", "week").distinct()
    w = Window.partitionBy("track_id", "country").orderBy("week")
    islands = weeks.select(
        "track_id",
        "country",
        "week",
        (F.floor(F.datediff("week", F.lit("2000-01-07").cast("date")) / F.lit(days)) - F.row_number().over(w)).alias("_run"),
    )
    runs = islands.groupBy("track_id", "country", "_run").agg(
        F.min("week").alias("_start"), F.count(F.lit(1)).alias("_length")
    )
    return runs.groupBy("track_id", "country").agg(
        F.min("_start").alias("debut_week"),
        F.sum("_length").alias("weeks"),
        F.max("_length").alias("longest_run"),
    )
