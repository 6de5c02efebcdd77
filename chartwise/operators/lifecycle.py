"""Track lifecycles: time from release to a chart debut, to the top, and after it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.dates import release_to_date


def _releases(tracks: DataFrame) -> DataFrame:
    return tracks.select("track_id", release_to_date("release_date", "release_year").alias("release"))


def time_to_chart(chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per track and country: debut week, best position that week, days since release.

    The debut is the minimum of (week, position) in one aggregate per track
    and country, which combines on the map side.
    """
    debuts = (
        chart.where(F.col("track_id").isNotNull())
        .groupBy("track_id", "country")
        .agg(F.min(F.struct("week", "position")).alias("_d"))
        .select("track_id", "country", F.col("_d.week").alias("debut_week"), F.col("_d.position").alias("debut_position"))
    )
    return debuts.join(_releases(tracks), "track_id", "left").select(
        "track_id",
        "country",
        "debut_week",
        "debut_position",
        "release",
        F.datediff("debut_week", "release").alias("days_to_chart"),
    )


def time_to_top(chart: DataFrame, tracks: DataFrame, rank: int = 1) -> DataFrame:
    """Per track and country reaching position ``rank`` or better: days from debut and release."""
    firsts = (
        chart.where(F.col("track_id").isNotNull())
        .groupBy("track_id", "country")
        .agg(
            F.min("week").alias("debut_week"),
            F.min(F.when(F.col("position") <= rank, F.col("week"))).alias("top_week"),
        )
        .where(F.col("top_week").isNotNull())
    )
    return firsts.join(_releases(tracks), "track_id", "left").select(
        "track_id",
        "country",
        "debut_week",
        "top_week",
        F.datediff("top_week", "debut_week").alias("days_from_debut"),
        F.datediff("top_week", "release").alias("days_from_release"),
    )


def time_to_top_by_country(chart: DataFrame, tracks: DataFrame, tops: Sequence[int] = (1, 5)) -> DataFrame:
    """Per country, the median days that tracks take to reach each of the ``tops``.

    The medians are exact. They are taken over (days, number of tracks) rows, so
    the values that meet in one task are bounded by the days of chart history and
    release dates, not by the tracks.
    """
    reached = reduce(
        DataFrame.unionByName, [time_to_top(chart, tracks, top).withColumn("top", F.lit(top)) for top in tops]
    )
    counted = reached.groupBy("country", "top", "days_from_debut", "days_from_release").agg(
        F.count(F.lit(1)).alias("tracks")
    )
    return counted.groupBy("country", "top").agg(
        F.sum("tracks").alias("tracks"),
        *[
            F.percentile(days, 0.5, F.col("tracks")).alias(f"median_{days}")
            for days in ("days_from_debut", "days_from_release")
        ],
    )


def country_lead_lag(chart: DataFrame) -> DataFrame:
    """For each ordered pair of countries, by how many weeks the first one charts their common tracks earlier.

    A track meets itself once per pair of countries that chart it, so a hit
    yields at most as many rows as there are pairs of country codes. Leads are
    counted before the medians are taken, which bounds them by the chart weeks.
    """
    debuts = chart.where(F.col("track_id").isNotNull()).groupBy("track_id", "country").agg(F.min("week").alias("debut"))
    first = debuts.select("track_id", F.col("country").alias("country_a"), F.col("debut").alias("_a"))
    second = debuts.select("track_id", F.col("country").alias("country_b"), F.col("debut").alias("_b"))
    leads = (
        first.join(second, "track_id")
        .where("country_a != country_b")
        .groupBy("country_a", "country_b", F.datediff("_b", "_a").alias("days"))
        .agg(F.count(F.lit(1)).alias("tracks"))
    )
    return leads.groupBy("country_a", "country_b").agg(
        F.sum("tracks").alias("tracks"),
        (F.percentile("days", 0.5, F.col("tracks")) / 7).alias("median_lead_weeks"),
        F.sum(F.when(F.col("days") > 0, F.col("tracks")).otherwise(0)).alias("a_first"),
        F.sum(F.when(F.col("days") < 0, F.col("tracks")).otherwise(0)).alias("b_first"),
    )


def release_trajectory(chart: DataFrame, artists: DataFrame | Sequence[str], country: str = "pl") -> DataFrame:
    """Streams and position of the chosen artists' tracks in ``country`` by weeks since debut.

    ``artists`` is a list of display texts or a DataFrame with an ``artist``
    column (for example a top-k result), matched by a semi-join.
    """
    rows = chart.where(F.col("country") == country)
    w = Window.partitionBy("track_id")  # one track's weeks in one country
    rows = rows.withColumn("_debut", F.min("week").over(w))
    if isinstance(artists, DataFrame):
        chosen = rows.join(artists.select("artist").distinct(), "artist", "left_semi")
    else:
        chosen = rows.where(F.col("artist").isin(list(artists)))
    return chosen.select(
        "artist",
        "track_id",
        "track_name",
        "week",
        (F.datediff("week", "_debut") / F.lit(7)).cast("int").alias("weeks_since_debut"),
        "position",
        "streams",
    )
