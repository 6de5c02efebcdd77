"""Merkle manifests: digests that prove which rows a dataset had, down to a single row.

Every row is a leaf. The leaves of one tree, in the order of their key, are hashed
in runs of ``ARITY``, again and again until one node remains, the tree's subroot; the
subroots are hashed likewise up to the root of the dataset. A row's proof consists of
the other nodes of each run on its way to the root.

A tree is cut into superblocks of ``ARITY ** LEVELS`` consecutive leaves. One pass
reduces each to a single node. These few nodes form a tree of the same kind, whose
proofs are found first. A second pass hands each superblock its leaves and the outer
nodes that their proofs share, and finishes all leaves there. So a task never holds
more than one superblock, however large the tree.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.storage import stored
from chartwise.llm.tables import read_table
from chartwise.operators.ranks import with_row_number

ARITY = 8
LEVELS = 4
#: The nodes left and right of one's own in each run, from the leaves up.
PATH = "array<struct<left: string, right: string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 of the fields' texts, each behind its length in bytes, NULL as ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def run_paths(nodes: list[str], rise: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The node that ``nodes`` reduce to, and for every level the neighbours of each of its nodes.

    A superblock of a larger tree always rises ``rise`` levels. 0 stands for a whole tree, which ends at one node.
    """
    levels = []
    while len(levels) < rise if rise else len(nodes) > 1:
        runs = [nodes[i : i + ARITY] for i in range(0, len(nodes), ARITY)]
        levels.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], levels


def path_of(levels: list[list[tuple[str, str]]], position: int) -> list[tuple[str, str]]:
    return [level[position // ARITY**height] for height, level in enumerate(levels)]


def fold(leaf: str, path: Iterable[tuple[str, str]]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, right in path:
        leaf = digest(left + leaf + right)
    return leaf


def _reduced(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("position")
    node, _ = run_paths(block["node"].tolist(), int(block["rise"].iloc[0]))
    return block[["tree", "block"]].head(1).assign(node=node)


def _placed(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes (tree, position, size, node) with their superblock and the levels it rises, 0 for a whole tree."""
    block = ARITY**levels
    return nodes.withColumns({"block": F.expr(f"position div {block}"), "rise": F.expr(f"if(size <= {block}, 0, {levels})")})


def superblock_paths(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, block, outer, subroot): the path from each superblock's node up to its tree's last node.

    ``nodes`` are placed nodes. Each call leaves one node of ``ARITY ** levels``, so a few calls reach the top.
    """
    tops = stored(nodes.select("tree", "block", "rise", "position", "node").groupBy("tree", "block").applyInPandas(_reduced, "tree long, block long, node string"), "superblocks")
    sizes = tops.groupBy("tree").agg(F.count("*").alias("size"))
    done = tops.join(sizes.where("size = 1"), "tree").select("tree", "block", F.expr(f"cast(array() AS {PATH})").alias("outer"), F.col("node").alias("subroot"))
    higher = _placed(tops.join(sizes.where("size > 1"), "tree").select("tree", F.col("block").alias("position"), "size", "node"), levels)
    if higher.isEmpty():
        return done
    return done.union(_cogrouped(higher, superblock_paths(higher, levels), _with_paths, f"tree long, block long, outer {PATH}, subroot string"))


def _cogrouped(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Bring each superblock's nodes together with the one row that holds its outer nodes."""
    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, schema)


def _outer_path(outer: pd.DataFrame) -> list[tuple[str, str]]:
    return [(step["left"], step["right"]) for step in outer["outer"].iloc[0]]


def _with_paths(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("position")
    _, levels = run_paths(block["node"].tolist(), int(block["rise"].iloc[0]))
    above = _outer_path(outer)
    paths = [[{"left": a, "right": b} for a, b in path_of(levels, i) + above] for i in range(len(block))]
    return pd.DataFrame({"tree": block["tree"], "block": block["position"], "outer": paths, "subroot": outer["subroot"].iloc[0]})


def _finished(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of all rows of a superblock, and the roots that the rows received lead to."""
    block = block.sort_values("position")
    _, levels = run_paths(block["node"].tolist(), int(block["rise"].iloc[0]))
    above = _outer_path(outer)
    proofs, roots = [], []
    for i, received in enumerate(block["received"]):
        path = path_of(levels, i) + above
        proofs.append([side for step in path for side in step if side])
        roots.append(fold(received, path))
    return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0], "proof": proofs, "folded_root": roots})


def verify_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root) of every row of ``rows`` (doc_id, tree, leaf, received).

    ``leaf`` is the row's digest as recorded, ``received`` the one to verify: where they
    differ, ``folded_root`` differs from ``root``. ``proof`` lists the neighbouring nodes,
    each side of a run as one text, from the leaf up to the root. Rows with equal ``tree``
    (any text, NULL included) form one tree, in the order of ``doc_id``, NULL first; rows that
    repeat an id follow each other by digest. Trees stand in the order of their bytes, NULL first.
    An empty table gives an empty one. A task holds ``ARITY ** levels`` rows at a time.
    """
    ranked = with_row_number(rows.select("doc_id", "tree", "leaf", "received"), ["tree", "doc_id", "leaf", "received"], "place")
    trees = ranked.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = stored(trees, "trees")
    same = ranked["tree"].eqNullSafe(trees["tree"])
    leaves = ranked.join(trees, same).select("doc_id", F.col("first").alias("tree"), (F.col("place") - F.col("first")).alias("position"), "size", F.col("leaf").alias("node"), "received")
    leaves = _placed(leaves, levels)
    outer = stored(superblock_paths(leaves, levels), "outer_nodes")
    subroots = with_row_number(outer.select("tree", "subroot").distinct(), ["tree"], "place").select(F.col("tree").alias("member"), F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("position"), F.col("subroot").alias("node"))
    top = _placed(subroots.withColumn("size", F.lit(subroots.count())), levels)
    above = _cogrouped(top, superblock_paths(top, levels), _with_paths, f"tree long, block long, outer {PATH}, subroot string")
    above = above.withColumnsRenamed({"block": "position", "outer": "above", "subroot": "root"}).join(subroots.select("member", "position"), "position")
    outer = outer.join(above.select(F.col("member").alias("tree"), "above", "root"), "tree").select("tree", "block", F.concat("outer", "above").alias("outer"), "subroot", "root")
    schema = "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string"
    return _cogrouped(leaves.drop("size"), outer, _finished, schema)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all documents, one tree per language, put to the test: a third of the
    texts, by a checksum of the id, come back with lower-case letters and must be noticed."""
    docs = read_table(spark, root, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.col("text"))
    received = [altered if name == "text" else F.col(name) for name in FIELDS]
    rows = docs.select("doc_id", F.col("lang").alias("tree"), row_digest(map(F.col, FIELDS)).alias("leaf"), row_digest(received).alias("received"))
    verified = verify_rows(rows)
    return verified.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
