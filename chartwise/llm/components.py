"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.storage import stored


def local_components(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest index reachable from each of ``n`` nodes, for links held in memory."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller ones. The number of links
    never grows and a step only takes minima per node, so a node with very many
    links is combined before the shuffle. Every round is written to shared storage.
    NULL ends are ignored; a node linked only with itself is its own component.
    """
    seen = None
    current = links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a IS NOT NULL AND b IS NOT NULL")
    current = stored(current.distinct(), "components")
    while True:
        both = current.union(current.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b >= a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        current = stored(smaller.select("a", F.col("low").alias("b")).union(smaller.select("b", "low")).distinct(), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        seen = state
