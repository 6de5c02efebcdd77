"""Seasonal songs: older titles whose streams gather in one calendar month.

Titles are grouped by their display text and artist, not by track id, so
re-releases of one song add up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.dates import align_to_year, season_start_year
from chartwise.operators.common import percent, top_n
from chartwise.operators.ranks import with_row_number


def track_month_share(chart: DataFrame, tracks: DataFrame, before: int = 2016) -> DataFrame:
    """Weekly streams of older songs with the share of lifetime streams in each month.

    Songs are chart rows of tracks released in 1..``before``-1. The month and
    lifetime totals are windows over one song's weeks, a group bounded by the
    number of chart weeks.
    """
    old = tracks.where((F.col("release_year") > 0) & (F.col("release_year") < before)).select("track_id")
    weekly = (
        chart.join(old, "track_id", "left_semi")
        .groupBy("week", "track_name", "artist")
        .agg(F.sum("streams").alias("streams"))
        .withColumn("month", F.month("week"))
    )
    song = Window.partitionBy("track_name", "artist")
    song_month = Window.partitionBy("track_name", "artist", "month")
    return weekly.select(
        "week",
        "track_name",
        "artist",
        "month",
        "streams",
        F.sum("streams").over(song_month).alias("month_streams"),
        F.sum("streams").over(song).alias("total"),
    ).withColumn("percent", percent(F.col("month_streams"), F.col("total")))


def seasonal_tracks(month_shares: DataFrame, month: int = 12, min_percent: float = 50.0, n: int = 20) -> DataFrame:
    """Songs with at least ``min_percent`` of their streams in ``month``, by lifetime streams."""
    qualifying = (
        month_shares.where((F.col("month") == month) & (F.col("percent") >= min_percent))
        .groupBy("track_name", "artist")
        .agg(F.max("total").alias("total"), F.max("percent").alias("december_percent"))
    )
    order = [F.col("total").desc_nulls_last(), F.col("track_name").asc(), F.col("artist").asc()]
    return top_n(qualifying, n, order).select("rank", "track_name", "artist", "total", "december_percent")


def seasonal_artists(month_shares: DataFrame, month: int = 12, min_percent: float = 50.0) -> DataFrame:
    """Artists of songs with at least ``min_percent`` of their streams in ``month``, by those streams.

    Every such artist is returned; the ranks are counted in parts.
    """
    songs = (
        month_shares.where((F.col("month") == month) & (F.col("percent") >= min_percent))
        .select("track_name", "artist", "month_streams", "total")
        .distinct()
    )
    artists = songs.groupBy("artist").agg(
        F.count(F.lit(1)).alias("songs"), F.sum("month_streams").alias("december_streams"), F.sum("total").alias("total")
    )
    ranked = with_row_number(artists, [F.col("december_streams").desc(), F.col("artist").asc()])
    return ranked.select("rank", "artist", "songs", "december_streams", "total")


def seasonal_curve(
    month_shares: DataFrame,
    seasonal: DataFrame,
    n: int = 5,
    months: Sequence[int] = (11, 12, 1),
    year: int = 2020,
    min_percent: float = 50.0,
) -> DataFrame:
    """Weekly streams of the top ``n`` seasonal titles laid on one calendar year.

    Titles match on text alone, so other artists' songs of the same title
    appear too; weeks that land on the same day are averaged.
    """
    titles = seasonal.where(F.col("rank") <= n).select("track_name").distinct()
    rows = month_shares.join(titles, "track_name", "left_semi").where(
        F.col("month").isin(list(months)) & (F.col("percent") >= min_percent)
    )
    return (
        rows.groupBy("track_name", "artist", align_to_year("week", year).alias("day"))
        .agg(F.avg(F.col("streams").cast("double")).alias("streams"))
    )


def season_onset(chart: DataFrame, seasonal: DataFrame) -> DataFrame:
    """First week of each July-to-June season in which each seasonal song charts anywhere,
    with the number of countries charting it that week."""
    songs = seasonal.select("track_name", "artist")
    rows = chart.join(songs, ["track_name", "artist"], "left_semi").withColumn("season", season_start_year("week"))
    w = Window.partitionBy("track_name", "artist", "season")
    first = rows.withColumn("_first", F.min("week").over(w)).where(F.col("week") == F.col("_first"))
    return first.groupBy("track_name", "artist", "season").agg(
        F.min("week").alias("first_week"), F.count_distinct("country").alias("countries")
    )
