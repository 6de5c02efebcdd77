"""Link embeddings by cosine with an epsilon grid order join.

Unit vectors with cosine c are sqrt(2 - 2c) apart; call that distance at the
threshold epsilon. Projected on a few leading principal directions, vectors get
no farther apart. A grid with cells of width epsilon on those directions orders all
vectors into one sequence, cell by cell. Blocks are intervals of the sequence;
only blocks whose bounding boxes come within epsilon of each other are joined, by
splitting both into ever shorter intervals and skipping those that are distant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.components import connected_components, local_components
from chartwise.llm.storage import stored
from chartwise.llm.tables import read_table

COSINE = 0.95
#: Principal directions of the grid, vectors that they are fitted on, vectors per block and per smallest interval.
DIRECTIONS, SAMPLE, BLOCK, INTERVAL = 6, 5000, 2048, 256
BLOCK_FIELDS = "ids binary, copies binary, vectors binary, low array<double>, high array<double>"


def _unit(numbers: np.ndarray, n: int) -> np.ndarray:
    """``n`` unit vectors in double precision, one per row."""
    x = numbers.astype(np.float64).reshape(n, -1)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return _unit(column.flatten().to_numpy(zero_copy_only=False), len(column))


def principal_directions(vectors: DataFrame) -> np.ndarray:
    """Orthonormal columns fitted on a bounded sample; they steer the order, not which vectors link."""
    sample = vectors.orderBy(F.xxhash64("embedding"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    x = _matrix(sample)
    return np.linalg.svd(x - x.mean(axis=0), full_matrices=False)[2][:DIRECTIONS].T


def _grid(batches: Iterator[pa.RecordBatch], directions: np.ndarray, epsilon: float) -> Iterator[pa.RecordBatch]:
    """Add the grid cell of each vector."""
    for batch in batches:
        cells = np.floor(_matrix(batch["embedding"]) @ directions / epsilon).astype(np.int32)
        column = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "cell"])


def _blocks(batches: Iterator[pa.RecordBatch], directions: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack each BLOCK consecutive vectors of the sequence into one row with its bounding box."""
    waiting: list[pa.RecordBatch] = []

    def packed(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        vectors = table["embedding"].combine_chunks()
        at = _matrix(vectors) @ directions
        row = {"ids": table["vec_id"].to_numpy().tobytes(), "copies": table["copies"].to_numpy().tobytes(), "vectors": vectors.flatten().to_numpy().tobytes(), "low": at.min(axis=0).tolist(), "high": at.max(axis=0).tolist()}
        return pa.RecordBatch.from_pylist([row], pa.schema([(k, pa.binary()) for k in ("ids", "copies", "vectors")] + [(k, pa.list_(pa.float64())) for k in ("low", "high")]))

    for batch in batches:
        waiting.append(batch)
        table = pa.Table.from_batches(waiting)
        while len(table) >= BLOCK:
            yield packed(table.slice(0, BLOCK))
            table = table.slice(BLOCK)
        waiting = table.to_batches()
    if waiting and sum(map(len, waiting)):
        yield packed(pa.Table.from_batches(waiting))


def interval_pairs(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray, cosine: float, epsilon: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) with x[i] and y[j] within reach, by recursion on intervals of both sequences."""
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        apart = np.maximum(np.maximum(at_x[a:b].min(axis=0) - at_y[c:d].max(axis=0), at_y[c:d].min(axis=0) - at_x[a:b].max(axis=0)), 0)
        if (apart * apart).sum() > epsilon * epsilon + 1e-9:
            continue
        if max(b - a, d - c) <= INTERVAL:
            i, j = np.nonzero(x[a:b] @ y[c:d].T >= cosine)
            yield i + a, j + c
        elif b - a >= d - c:
            todo += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            todo += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _linked(batches: Iterator[pa.RecordBatch], directions: np.ndarray, cosine: float, epsilon: float) -> Iterator[pa.RecordBatch]:
    """(vec_id, links, low) for each vector with a link in a pair of blocks; ``low`` is the smallest id it reaches there.

    Links are counted interval by interval; only what connects each interval's vectors is kept.
    """

    def numbers(row: dict, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(row[name].as_buffer(), kind)

    for batch in batches:
        for at in range(len(batch)):
            row = {name: batch[name][at] for name in batch.schema.names}
            same = row["block"].as_py() == row["other"].as_py()
            ids, copies, x = numbers(row, "ids", np.int64), numbers(row, "copies", np.int64), numbers(row, "vectors", np.float32)
            other_ids, other_copies, y = numbers(row, "other_ids", np.int64), numbers(row, "other_copies", np.int64), numbers(row, "other_vectors", np.float32)
            x, y = _unit(x, len(ids)), _unit(y, len(other_ids))
            names, shift = (ids, 0) if same else (np.concatenate([ids, other_ids]), len(ids))
            order = np.argsort(names, kind="stable")
            rank = np.empty(len(order), int)
            rank[order] = np.arange(len(order))
            links, joined = np.zeros(len(names)), [np.zeros((2, 0), int)]
            for i, j in interval_pairs(x, y, x @ directions, y @ directions, cosine, epsilon):
                if same:
                    i, j = i[i != j], j[i != j]
                links += np.bincount(i, other_copies[j], len(names))
                if not same:
                    links += np.bincount(j + shift, copies[i], len(names))
                near, index = np.unique(rank[np.concatenate([i, j + shift])], return_inverse=True)
                joined.append(np.stack([near, near[local_components(index[: len(i)], index[len(i) :], len(near))]]))
            low = names[order][local_components(*np.concatenate(joined, axis=1), len(order))][rank]
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(names[some]), pa.array(links[some].astype(np.int64)), pa.array(low[some])], ["vec_id", "links", "low"])


def close_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """(block, other) for every two blocks, and each with itself, whose boxes come within epsilon."""
    cell = lambda side: F.floor(F.col(side)[0] / epsilon)
    boxes = blocks.select("block", "low", "high")
    one = boxes.withColumn("cell", F.explode(F.sequence(cell("low") - 1, cell("high") + 1)))
    two = boxes.toDF("other", "other_low", "other_high").withColumn("cell", F.explode(F.sequence(F.floor(F.col("other_low")[0] / epsilon), F.floor(F.col("other_high")[0] / epsilon))))
    gap = "aggregate(zip_with(zip_with(low, other_high, (a, b) -> a - b), zip_with(other_low, high, (a, b) -> a - b), (a, b) -> greatest(a, b, 0D)), 0D, (s, x) -> s + x * x)"
    return one.join(two, "cell").where((F.col("block") <= F.col("other")) & (F.expr(gap) <= epsilon * epsilon + 1e-9)).select("block", "other").distinct()


def _classes(valid: DataFrame, cosine: float) -> DataFrame:
    """(embedding, n_links, component_id) per different vector of ``valid``, all of one length."""
    epsilon = float(np.sqrt(2 - 2 * cosine))
    distinct = stored(valid.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    directions = principal_directions(distinct)
    fields = "embedding array<float>, vec_id long, copies long"
    placed = distinct.mapInArrow(partial(_grid, directions=directions, epsilon=epsilon), f"{fields}, cell array<int>")
    ordered = placed.repartitionByRange(1 + distinct.count() // (4 * BLOCK), "cell", "vec_id").sortWithinPartitions("cell", "vec_id")
    blocks = ordered.drop("cell").mapInArrow(partial(_blocks, directions=directions), BLOCK_FIELDS)
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
    other = blocks.drop("low", "high").toDF("other_ids", "other_copies", "other_vectors", "other")
    pairs = close_blocks(blocks, epsilon).join(blocks.drop("low", "high"), "block").join(other, "other")
    found = pairs.mapInArrow(partial(_linked, directions=directions, cosine=cosine, epsilon=epsilon), "vec_id long, links long, low long")
    found = stored(found, "links")
    components = connected_components(found.selectExpr("vec_id AS a", "low AS b"))
    counted = distinct.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
    return counted.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def join_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding, ...).

    ``n_links`` counts the other rows at ``cosine`` or more, copies included;
    ``component_id`` is the smallest vec_id reachable by links. Vectors that are
    NULL, all zero, or hold NULL or non-finite numbers link with nothing, and others
    only with vectors of their own length. Equal vectors are joined once.
    """
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: x + 0.0).cast("array<float>").alias("embedding"))
    usable = "forall(embedding, x -> x IS NOT NULL AND abs(x) < float('inf')) AND exists(embedding, x -> x != 0)"
    valid = vectors.where(F.expr(usable) & F.col("vec_id").isNotNull())
    lengths = [r.n for r in valid.select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()]
    alone = F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept")
    if not lengths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    classes = reduce(DataFrame.union, [_classes(valid.where(F.size("embedding") == n), cosine) for n in lengths])
    joined = vectors.join(classes, "embedding", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).select("*", alone)


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near copies of every embedding."""
    return join_vectors(read_table(spark, root, "embeddings"))
