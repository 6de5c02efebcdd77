"""Stream-weighted audio profiles of charts, countries and popularity scores.

A country-week's profile weighs each chart row's audio features by its
streams and divides by all of the week's streams, including rows whose track
has no metadata, so missing metadata pulls values toward zero. Key and mode
are averaged as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators.common import ratio
from chartwise.sources.schemas import FEATURES

# Attributes averaged per popularity score (the features plus year and duration).
POPULARITY_ATTRIBUTES = (
    "acousticness",
    "release_year",
    "danceability",
    "energy",
    "instrumentalness",
    "key",
    "liveness",
    "loudness",
    "mode",
    "speechiness",
    "tempo",
    "duration_ms",
    "valence",
)


def with_features(chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Chart rows with their track's features, keeping rows without metadata."""
    return chart.join(
        tracks.selectExpr("track_id", "popularity", "release_year", "duration_ms", *FEATURES), "track_id", "left"
    )


def weighted_features(chart: DataFrame, tracks: DataFrame, renormalize: bool = False) -> DataFrame:
    """Stream-weighted mean of each feature per country and week.

    One aggregate per country-week: the total of all streams and, per feature,
    the sum of streams times the feature over rows that have it. By default
    the divisor is every stream of the week, so rows without metadata pull
    values toward zero (a week where no row has the feature gets 0; NULL only
    when the week's total is NULL or 0); ``renormalize=True`` divides by the
    streams of the rows that carry the feature instead.
    """
    rows = with_features(chart, tracks)
    aggs = [F.expr("sum(streams) AS _total")]
    for f in FEATURES:
        # A sum over no rows is 0: a week whose rows all lack the feature scores 0.
        aggs.append(F.expr(f"coalesce(sum(CAST(streams AS DOUBLE) * CAST({f} AS DOUBLE)), 0.0D) AS _s_{f}"))
        if renormalize:
            aggs.append(F.expr(f"sum(CASE WHEN {f} IS NOT NULL THEN CAST(streams AS DOUBLE) END) AS _w_{f}"))
    sums = rows.groupBy("country", "week").agg(*aggs)
    divisor = "_w_{f}" if renormalize else "_total"
    return sums.selectExpr(
        "country",
        "week",
        *[
            f"CASE WHEN CAST({divisor.format(f=f)} AS DOUBLE) <> 0 "
            f"THEN CAST(_s_{f} AS DOUBLE) / CAST({divisor.format(f=f)} AS DOUBLE) END AS {f}"
            for f in FEATURES
        ],
    )


def country_profile(weekly: DataFrame) -> DataFrame:
    """Each country's unweighted mean of its weekly profiles."""
    return weekly.groupBy("country").agg(*[F.avg(f).alias(f) for f in FEATURES])


def seasonal_feature_contrast(weekly: DataFrame) -> DataFrame:
    """Per country, mean profile of summer weeks (Jun-Aug) and winter weeks (Dec-Feb)."""
    m = F.month("week")
    season = F.when(m.isin(6, 7, 8), F.lit("summer")).when(m.isin(12, 1, 2), F.lit("winter"))
    return (
        weekly.withColumn("season", season)
        .where(F.col("season").isNotNull())
        .groupBy("country", "season")
        .agg(F.count(F.lit(1)).alias("weeks"), *[F.avg(f).alias(f) for f in FEATURES])
    )


def _with_week_total(chart: DataFrame) -> DataFrame:
    # One country-week holds one chart, so the window never grows with the data.
    w = Window.partitionBy("country", "week")
    return chart.withColumn("_total", F.sum("streams").over(w))


def chart_weights(chart: DataFrame) -> DataFrame:
    """Chart rows with ``streams_total`` of their country-week and ``factor`` =
    streams / streams_total (NULL when the total is NULL or 0)."""
    rows = _with_week_total(chart)
    return rows.withColumn("factor", ratio(F.col("streams"), F.col("_total"))).withColumnRenamed(
        "_total", "streams_total"
    )


def features_by_popularity(chart: DataFrame, tracks: DataFrame, weighted: bool = True) -> DataFrame:
    """Mean attribute values per track popularity over stream-weighted contributions.

    Each chart row's features become (streams / country-week total) * feature;
    distinct combinations of popularity and the thirteen attributes are then
    averaged per popularity, after dropping unknown release years. With
    ``weighted=False`` the raw feature values are used instead.
    """
    rows = with_features(_with_week_total(chart), tracks)
    weight = ratio(F.col("streams"), F.col("_total")) if weighted else F.lit(1.0)
    contrib = rows.select(
        "popularity",
        *[
            (weight * F.col(a).cast("double")).alias(a) if a in FEATURES else F.col(a)
            for a in POPULARITY_ATTRIBUTES
        ],
    ).distinct()
    known = contrib.where(F.col("release_year").isNotNull() & (F.col("release_year") != 0))
    return known.groupBy("popularity").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(a).cast("double")).alias(a) for a in POPULARITY_ATTRIBUTES]
    )


def song_streams_by_popularity(chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Charted tracks per popularity score, with the sum and mean of their own total streams.

    Tracks without metadata form the NULL group; tracks without any counted
    streams count as tracks only.
    """
    totals = chart.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.sum("streams").alias("_total"))
    return (
        totals.join(tracks.select("track_id", "popularity"), "track_id", "left")
        .groupBy("popularity")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.sum("_total").alias("streams"),
            F.avg(F.col("_total").cast("double")).alias("mean_streams"),
        )
    )


def streams_by_popularity(chart: DataFrame, tracks: DataFrame, measure: str = "chart_total") -> DataFrame:
    """Mean streams per track popularity score; rows without metadata form the NULL group.

    ``measure="chart_total"`` averages, over chart rows, the whole country-week
    chart's streams; ``measure="track_total"`` averages each track's own
    lifetime streams over the tracks of each score.
    """
    pops = tracks.select("track_id", "popularity")
    if measure == "chart_total":
        rows = _with_week_total(chart).join(pops, "track_id", "left")
        return rows.groupBy("popularity").agg(
            F.count(F.lit(1)).alias("rows"), F.avg(F.col("_total").cast("double")).alias("mean_streams")
        )
    if measure == "track_total":
        per_track = chart.groupBy("track_id").agg(F.sum("streams").alias("_total"))
        rows = per_track.join(pops, "track_id", "left")
        return rows.groupBy("popularity").agg(
            F.count(F.lit(1)).alias("rows"), F.avg(F.col("_total").cast("double")).alias("mean_streams")
        )
    raise ValueError(f"unknown measure {measure!r}")
