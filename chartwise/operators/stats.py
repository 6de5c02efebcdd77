"""Distribution statistics computed as aggregates: medians, box plots, lines, histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the distinct values of a group are ranked in, one task each.
PARTS = 32


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Count ``n``, ``mean`` and exact quantiles (linear interpolation) of ``value`` per group.

    ``quantiles`` maps column names to shares, such as 0.5 for the median. NULL
    values don't count; a group with no other has 0 and NULLs.

    No task holds a group's values: equal values are counted first, then a small
    sketch cuts each group's distinct values into parts of similar size, and ranks
    continue from the exact counts of the parts before. The sketch's error only
    moves work between tasks.
    """
    counted = df.groupBy(F.struct(*by).alias("group"), F.col(value).cast("double").alias("value")).agg(
        F.count(value).alias("copies")
    )
    totals = counted.groupBy("group").agg(
        F.sum("copies").alias("n"),
        F.try_divide(F.sum(F.col("value") * F.col("copies")), F.sum("copies")).alias("mean"),
        F.percentile_approx("value", [i / PARTS for i in range(1, PARTS)], 1000).alias("cuts"),
    )
    placed = counted.join(totals, "group").withColumn("part", F.expr("coalesce(size(filter(cuts, c -> c < value)), 0)")).drop("cuts")
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("group", "part").agg(F.sum("copies").alias("size"))
    parts = parts.select("group", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("group", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(parts, ["group", "part"]).withColumn("end", F.col("before") + F.sum("copies").over(within))

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("end") - F.col("copies") <= rank) & (rank < F.col("end")), F.col("value")))

    picks, results = [], []
    for name, share in quantiles.items():
        rank = F.lit(share) * (F.col("n") - 1)
        picks += [at_rank(F.floor(rank)).alias(f"{name}_low"), at_rank(F.ceil(rank)).alias(f"{name}_high")]
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        results.append((low + (rank - F.floor(rank)) * (high - low)).alias(name))
    found = ranked.groupBy("group").agg(F.max("n").alias("n"), F.max("mean").alias("mean"), *picks)
    return found.select("group.*", "n", "mean", *results)


def mean_median(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Count, mean and exact median of ``value`` per group (non-NULL values only)."""
    return exact_quantiles(df, by, value, {"median": 0.5})


def mean_approx_median(df: DataFrame, by: Sequence[str], value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Count, mean and an approximate median with rank error about n / ``accuracy``.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory stays
    bounded however many values a group holds.
    """
    return df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.percentile_approx(value, 0.5, accuracy).alias("approx_median"),
    )


def box_stats(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Box-plot numbers per group: quartiles (linear interpolation), whiskers, outliers.

    The whiskers and the outlier count need a second pass over the values with
    their group's fences, one row per group. Spark broadcasts these when they
    measure small, which spares shuffling the values by a few hot groups.
    """
    vals = df.where(F.col(value).isNotNull())
    quartiles = exact_quantiles(vals, by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = quartiles.drop("mean").withColumns(
        {
            "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    v = F.col(value)
    whiskers = (
        vals.select(*by, value)
        .join(fences.select(*by, "_lo", "_hi"), list(by), "inner")
        .groupBy(*by)
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
            F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
        )
    )
    return fences.join(whiskers, list(by), "inner").select(
        *by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def trend_lines(df: DataFrame, x: str, attributes: Sequence[str]) -> DataFrame:
    """Least-squares line of each attribute on ``x``: n, slope and intercept.

    NULL slope and intercept when fewer than two points or ``x`` does not vary.
    """
    long = df.select(
        x,
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("double").alias("y")) for a in attributes])
        ).alias("_kv"),
    ).select(F.col(x).cast("double").alias("x"), "_kv.attribute", "_kv.y")
    valid = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    fit = valid.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    names = df.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    return names.join(fit, "attribute", "left").select(
        "attribute", F.coalesce("n", F.lit(0)).alias("n"), "slope", "intercept"
    )


def histogram_2d(df: DataFrame, x: str, y: str, bins: int = 20, x_name: str = "x", y_name: str = "y") -> DataFrame:
    """Counts per cell of an equal-width ``bins`` x ``bins`` grid over the data range.

    The maximum value falls in the last bin; a constant axis puts everything
    in bin 0. The range is one global aggregate, attached as a scalar subquery.
    """
    vals = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y)
    # The data range: one struct-valued scalar subquery, evaluated once.
    rng = vals.agg(
        F.struct(F.min(x).alias("xlo"), F.max(x).alias("xhi"), F.min(y).alias("ylo"), F.max(y).alias("yhi"))
    ).scalar()
    xlo, xhi, ylo, yhi = (rng.getField(k) for k in ("xlo", "xhi", "ylo", "yhi"))

    def bin_of(c: str, lo, hi):
        width = hi - lo
        raw = F.floor(F.lit(float(bins)) * (F.col(c) - lo) / width).cast("int")
        return F.when(width == 0, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))

    def edge(b: str, lo, hi):
        return lo + F.col(b) * (hi - lo) / F.lit(float(bins))

    x_bin, y_bin = f"{x_name}_bin", f"{y_name}_bin"
    counts = (
        vals.select(bin_of(x, xlo, xhi).alias(x_bin), bin_of(y, ylo, yhi).alias(y_bin))
        .groupBy(x_bin, y_bin)
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    return counts.select(
        x_bin,
        y_bin,
        edge(x_bin, xlo, xhi).alias(f"{x_name}_from"),
        edge(y_bin, ylo, yhi).alias(f"{y_name}_from"),
        "pairs",
    )
