"""Mix text sources to target weights along a curriculum that shifts over training.

Every source has a weight. Its *target* is the number of words the mix takes
from it: the weight's share of the whole mix, at most ``most`` times the
source's own size; what a small source can't supply goes to the others by
weight. A source's documents are read one after another in a fixed random
order, again from the start where the target exceeds the source, and the last
pass ends inside a document where the target is reached.

Each source also has a *tilt*, the slope of its weight over training time u in
[0, 1]: ``1 + tilt * (2u - 1)``. The integral of that schedule is the source's
cumulative demand for words; inverting it gives the time at which the words of
each document are due. Sorting all passes by that time yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
TILTS = (-0.5, 0.0, 0.5)
#: Running sums are taken per source and bucket, so no task sees a whole source.
BUCKETS = 4096

WORD_COUNT = r"coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0)"


def source_targets(sizes: DataFrame, weights: Sequence[float], tilts: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target, tilt) from one row per source (source, source_size).

    Sources take ``weights`` and ``tilts`` in turn, in code-point order with NULL
    last. Filling up by weight, sources hit their limit in the order of limit per
    weight; the level after the last that does is the highest of all levels.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, map(float, values))), (turn % len(values) + 1).cast("int"))
    limits = sizes.select("*", pick(weights).alias("weight"), pick(tilts).alias("tilt"), (F.col("source_size") * most).alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("limit")
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        limits.withColumn("level", level)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target", "tilt")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    tilts: Sequence[float] = TILTS,
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with what the mix takes of each document.

    Adds ``size`` (words of the text; NULL text: 0), ``source_size``, ``target``
    (both of its source), ``taken`` (words taken, repeats counted) and
    ``positions`` (the training time in [0, 1] of each pass that takes words of
    it; empty if none does). Input columns of these names are replaced, and those
    named ``_source``, ``_rank``, ``_bucket``, ``_start``, ``_plan`` or ``_passes`` are dropped. The mix
    has ``share`` times the words of all documents. Every row is a document of
    its own, repeated ids included; a NULL source is a source.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rank = F.xxhash64("doc_id", "text")
    sized = docs.withColumn("size", F.expr(WORD_COUNT).cast("long")).withColumns(
        {"_source": key, "_rank": rank, "_bucket": F.pmod(rank, F.lit(BUCKETS))}
    )
    buckets = sized.groupBy("_source", "source", "_bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, tilts, share, most)
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        buckets.withColumn("_start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .drop("source", "words")
        .join(targets.select(key.alias("_source"), F.struct("source_size", "target", "tilt").alias("_plan")), "_source")
    )
    within = Window.partitionBy("_source", "_bucket").orderBy("_rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.join(starts, ["_source", "_bucket"])
        .withColumn("_start", F.col("_start") + F.sum("size").over(within) - F.col("size"))
        .withColumns({"source_size": F.col("_plan.source_size"), "target": F.col("_plan.target")})
    )
    goal = "cast(round(target) AS bigint)"
    passes = f"transform(sequence(0, {int(most)}), p -> greatest(0, least(size, {goal} - p * source_size - _start)))"
    due = "(p.start / target)"
    time = f"2 * {due} / ((1 - _plan.tilt) + sqrt((1 - _plan.tilt) * (1 - _plan.tilt) + 4 * _plan.tilt * {due}))"
    return (
        placed.withColumn("_passes", F.expr(passes))
        .withColumn("taken", F.expr("aggregate(_passes, 0L, (a, b) -> a + b)"))
        .withColumn(
            "positions",
            F.expr(
                "transform(filter(transform(_passes, (n, i) -> struct(n AS n, _start + i * source_size AS start)), p -> p.n > 0), "
                f"p -> coalesce({time}, 0D))"
            ),
        )
        .drop("_source", "_rank", "_bucket", "_start", "_plan", "_passes")
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per pass over a document, range-sorted by its ``position`` in training."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "doc_id")


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """What the standard mix takes of each document, sorted by when it is first read."""
    columns = ["doc_id", "size", "source_size", "target", "taken", "positions"]
    mixed = mix_sources(read_table(spark, root, "documents")).select(columns)
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
