"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Ids are counted by so many leading bits of their hash before any is ranked.
SLOT_BITS = 16
#: Bytes of the longest text that a classifier learns from.
LONGEST = 1 << 18


def held_out() -> Column:
    """A fifth of all documents, by a checksum of the id; no classifier learns from them."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pa.Table:
    """(text, label) of at most ``per_label`` documents of each label outside the held-out ones.

    ``labels`` has (doc_id, label). Which documents are taken depends on the hashes of
    their ids alone. Counts per leading part of the hash tell where the sample ends, so no
    task ranks all ids of a label. An id with several texts gives the smallest of
    them, and texts of more than LONGEST bytes are left out: the sample stays small
    however often ids repeat and however long texts are.
    """
    known = labels.select("doc_id", "label").where(~held_out() & F.col("label").isNotNull()).distinct()
    known = known.withColumn("slot", F.shiftright(F.xxhash64("doc_id"), 64 - SLOT_BITS))
    earlier = Window.partitionBy("label").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = known.groupBy("label", "slot").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    first = known.join(slots.where(F.col("before") < per_label), ["label", "slot"])
    chosen = first.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= per_label).select("doc_id", "label")
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST)
    found = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return found.orderBy("label", F.xxhash64("doc_id")).select("text", "label").toArrow()
