"""Taste similarity between countries from their audio profiles.

Profiles are one row per country (or per country and week), a set bounded by
the world's country codes. A pair table is therefore at most the square of
that bound; pairs are formed by joining the broadcast profile table to
itself, never the chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.text import pair_label
from chartwise.functions.vectors import cosine_sql
from chartwise.operators.common import with_continent
from chartwise.sources.schemas import FEATURES


def _side(df: DataFrame, suffix: str, keys: tuple[str, ...] = ()) -> DataFrame:
    return df.selectExpr(*keys, f"country AS country{suffix}", *[f"{f} AS {f}{suffix}" for f in FEATURES])


def _cos(a: str = "_a", b: str = "_b"):
    return F.expr(cosine_sql([f"{f}{a}" for f in FEATURES], [f"{f}{b}" for f in FEATURES]))


def zscore_profiles(profiles: DataFrame) -> DataFrame:
    """Standardize each feature across countries (mean 0, sample deviation 1).

    Without it tempo, in the hundreds, dominates a cosine of raw profiles.
    The statistics are one aggregate, attached as a scalar subquery.
    """
    stats = profiles.agg(
        F.struct(*[F.avg(f).alias(f"m_{f}") for f in FEATURES], *[F.stddev_samp(f).alias(f"s_{f}") for f in FEATURES])
    ).scalar()
    return profiles.select(
        "country",
        *[
            F.when(stats.getField(f"s_{f}") != 0, (F.col(f) - stats.getField(f"m_{f}")) / stats.getField(f"s_{f}")).alias(f)
            for f in FEATURES
        ],
    )


def country_similarity(profiles: DataFrame, countries: DataFrame, scale: str | None = None) -> DataFrame:
    """Cosine similarity of every ordered pair of different countries, with names and continents.

    Features are used unscaled by default; ``scale="zscore"`` standardizes
    them across countries first.
    """
    if scale == "zscore":
        profiles = zscore_profiles(profiles)
    elif scale is not None:
        raise ValueError(f"unknown scale {scale!r}")
    a = _side(profiles, "_a")
    b = _side(profiles, "_b")
    pairs = a.join(F.broadcast(b), F.col("country_a") != F.col("country_b"), "inner").select(
        F.upper("country_a").alias("country_a"), F.upper("country_b").alias("country_b"), _cos().alias("similarity")
    )
    named = with_continent(pairs, countries, on="country_a", name_col="name_a", continent_col="continent_a")
    named = with_continent(named, countries, on="country_b", name_col="name_b", continent_col="continent_b")
    return named.select("country_a", "country_b", "similarity", "name_a", "continent_a", "name_b", "continent_b")


def continent_similarity_matrix(similarity: DataFrame) -> DataFrame:
    """Mean similarity per ordered continent pair over its country pairs."""
    return (
        similarity.where(F.col("continent_a").isNotNull() & F.col("continent_b").isNotNull())
        .groupBy("continent_a", "continent_b")
        .agg(F.avg("similarity").alias("similarity"), F.count(F.lit(1)).alias("pairs"))
    )


def similarity_vs_distance(similarity: DataFrame, distances: DataFrame) -> DataFrame:
    """Similarity beside distance for each unordered pair (country_a > country_b)."""
    return (
        similarity.where(F.col("country_a") > F.col("country_b"))
        .join(distances, ["country_a", "country_b"], "inner")
        .select(
            "country_a",
            "country_b",
            "similarity",
            "distance_km",
            "continent_a",
            "continent_b",
            pair_label("continent_a", "continent_b").alias("continent_pair"),
        )
    )


def continent_pair_ranking(pairs: DataFrame, similarity: DataFrame, continent: str = "Europe") -> DataFrame:
    """Pairs inside one continent from least to most similar, then nearest first."""
    inside = pairs.where((F.col("continent_a") == continent) & (F.col("continent_b") == continent))
    names = similarity.select("country_a", "country_b", "name_a", "name_b")
    named = inside.join(names, ["country_a", "country_b"], "left")
    order = [
        F.col("similarity").asc_nulls_last(),
        F.col("distance_km").asc_nulls_last(),
        F.col("country_a").asc(),
        F.col("country_b").asc(),
    ]
    # Every pair is ranked; their count is bounded by the continent's countries squared.
    ranked = named.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "country_a", "country_b", "name_a", "name_b", "similarity", "distance_km")


def country_neighbours(similarity: DataFrame, distances: DataFrame, country: str = "PL") -> DataFrame:
    """One country against all others: similarity, distance and nearness rank."""
    code = country.upper()
    mine = similarity.where(F.col("country_a") == code)
    dist = distances.where(F.col("country_a") == code).select("country_b", "distance_km")
    joined = mine.join(dist, "country_b", "left")
    w = Window.orderBy(F.col("distance_km").asc_nulls_last(), F.col("country_b").asc())
    return joined.select(
        "country_b",
        "name_b",
        "continent_b",
        "similarity",
        "distance_km",
        F.row_number().over(w).alias("distance_rank"),
    )


def pair_similarity_trend(weekly: DataFrame, a: str = "pl", b: str = "us") -> DataFrame:
    """Week-by-week cosine of two countries' profiles, for weeks both have."""
    left = _side(weekly.where(F.col("country") == a), "_a", ("week",))
    right = _side(weekly.where(F.col("country") == b), "_b", ("week",))
    return left.join(right, "week", "inner").select("week", _cos().alias("similarity"))


# Origin of the time axis of similarity slopes: the first chart week.
SLOPE_ORIGIN = "2015-01-02"


def weekly_country_similarity(weekly: DataFrame) -> DataFrame:
    """Per unordered country pair: weeks compared, mean weekly cosine and its slope per year.

    Pairs are formed within each week (an equi-join on week), so a week holds
    at most the square of the number of countries.
    """
    left = _side(weekly, "_a", ("week",))
    right = _side(weekly, "_b", ("week",))
    per_week = left.join(right, "week", "inner").where(F.col("country_a") < F.col("country_b")).select(
        "country_a",
        "country_b",
        "week",
        _cos().alias("similarity"),
    )
    t = F.datediff(F.col("week"), F.lit(SLOPE_ORIGIN).cast("date")).cast("double") / F.lit(365.25)
    # Weeks with a NULL cosine keep the pair but count nowhere.
    return per_week.withColumn("t", t).groupBy("country_a", "country_b").agg(
        F.count("similarity").alias("weeks"),
        F.avg("similarity").alias("mean_similarity"),
        F.regr_slope("similarity", "t").alias("slope_per_year"),
    )
