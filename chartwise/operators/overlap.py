"""How much of their weekly charts countries have in common.

A track's countries in one week are a set bounded by the world's country codes,
so the pairs made from it are bounded too, however many rows the chart has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["country_a", "country_b"]


def track_countries(chart: DataFrame) -> DataFrame:
    """(week, track_id, countries): where each track charted in each week."""
    return (
        chart.where(F.col("track_id").isNotNull())
        .groupBy("week", "track_id")
        .agg(F.collect_set("country").alias("countries"))
    )


def chart_overlap(charted: DataFrame) -> DataFrame:
    """Weeks, mean overlap in percent and shared tracks of every two countries.

    ``charted`` comes from ``track_countries``. A week counts for a pair when both
    have tracks in it; its overlap is the tracks in both charts against those in
    either. ``shared_tracks`` were in both charts in the same week at least once.
    """
    sizes = charted.select("week", F.explode("countries").alias("country")).groupBy("week", "country").count()
    both = (
        sizes.toDF("week", "country_a", "tracks_a")
        .join(sizes.toDF("week", "country_b", "tracks_b"), "week")
        .where("country_a < country_b")
    )
    shared = charted.selectExpr("week", "track_id", "countries", "explode(countries) AS country_a").selectExpr(
        "week", "track_id", "country_a", "explode(filter(countries, c -> c > country_a)) AS country_b"
    )
    per_week = shared.groupBy("week", *PAIR).agg(F.count("*").alias("shared"))
    overlap = F.expr("100D * coalesce(shared, 0) / (tracks_a + tracks_b - coalesce(shared, 0))")
    means = (
        both.join(per_week, ["week", *PAIR], "left")
        .groupBy(*PAIR)
        .agg(F.count("*").alias("weeks"), F.avg(overlap).alias("mean_overlap"))
    )
    tracks = shared.select(*PAIR, "track_id").distinct().groupBy(*PAIR).agg(F.count("*").alias("shared_tracks"))
    return means.join(tracks, PAIR, "left").select(
        *PAIR, "weeks", "mean_overlap", F.coalesce("shared_tracks", F.lit(0)).alias("shared_tracks")
    )
