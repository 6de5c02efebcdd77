"""Streams by the release year of the charted tracks: eras and old albums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.text import clean_album_name, release_era
from chartwise.operators.common import percent, top_n


def release_year_streams(chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Streams per week, country and known release year of the charted tracks."""
    years = tracks.select("track_id", "release_year").where(
        F.col("release_year").isNotNull() & (F.col("release_year") != 0)
    )
    return (
        chart.join(years, "track_id", "inner")
        .groupBy("week", "country", "release_year")
        .agg(F.sum("streams").alias("streams"))
    )


def era_share_trend(year_streams: DataFrame, cutoff: int = 2016) -> DataFrame:
    """Weekly percent of known-year streams by era: decades before ``cutoff``, years from it."""
    per = year_streams.groupBy("week", release_era("release_year", cutoff).alias("era")).agg(
        F.sum("streams").alias("streams")
    )
    w = Window.partitionBy("week")  # the eras of one week
    return per.select("week", "era", "streams", percent(F.col("streams"), F.sum("streams").over(w)).alias("percent"))


def top_albums_by_week(
    chart: DataFrame,
    tracks: DataFrame,
    years: tuple[int, int] = (1970, 1979),
    start: str = "2018-05-01",
    end: str = "2020-07-01",
    n: int = 2,
) -> DataFrame:
    """Each week's ``n`` most-streamed artist-album pairs from albums of one release period."""
    rows = chart.where(F.col("week").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    albums = tracks.where(F.col("release_year").between(years[0], years[1])).select(
        "track_id", clean_album_name("album_name").alias("album")
    )
    per = rows.join(albums, "track_id", "inner").groupBy("week", "artist", "album").agg(F.sum("streams").alias("streams"))
    order = [F.col("streams").desc_nulls_last(), F.col("artist").asc(), F.col("album").asc()]
    return top_n(per, n, order, by=("week",)).select("week", "rank", "artist", "album", "streams")
