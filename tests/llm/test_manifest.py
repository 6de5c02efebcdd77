"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from chartwise.llm import manifest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node and, for every leaf, its neighbours from the bottom up."""
    neighbours: list[list[str]] = [[] for _ in nodes]
    above = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(above):
            run = i - i % 8
            for leaf in leaves:
                neighbours[leaf] += [side for side in ("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])) if side]
        nodes = [h("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        above = [sum(above[i : i + 8], []) for i in range(0, len(above), 8)]
    return nodes[0], neighbours


def expected(rows: list[tuple]) -> dict:
    trees: dict = {}
    for doc, name, leaf, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(name, []).append((doc, leaf))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = [tree([leaf for _, leaf in trees[name]]) for name in names]
    root, above = tree([subroot for subroot, _ in built])
    return {
        (doc, leaf): (subroot, root, own + outer)
        for name, (subroot, neighbours), outer in zip(names, built, above, strict=True)
        for (doc, leaf), own in zip(trees[name], neighbours, strict=True)
    }


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_trees_of_every_size_match(spark, levels):
    # 513 leaves leave a last run of one node on two levels; single leaves are their own subroots.
    rows = [(i, name, h(f"{name}{i}"), h(f"{name}{i}")) for name, n in (("en", 513), ("de", 65), (None, 9), ("é", 1), ("", 8)) for i in range(n)]
    rows += [(None, "en", h("no id"), h("no id")), (7, "en", h("again"), h("again"))]
    table = spark.createDataFrame(rows, "doc_id long, tree string, leaf string, received string")
    found = manifest.verify_rows(table, levels).collect()
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof) for r in found} == expected(rows)
    assert len(found) == len(rows)
    assert all(r.folded_root == r.root for r in found)


def test_one_altered_row_is_found(spark):
    rows = [(i, "en", h(str(i)), h("altered" if i == 77 else str(i))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, tree string, leaf string, received string")
    assert [r.doc_id for r in manifest.verify_rows(table, 2).where("folded_root != root").collect()] == [77]


def test_empty_and_single_rows(spark):
    schema = "doc_id long, tree string, leaf string, received string"
    assert manifest.verify_rows(spark.createDataFrame([], schema)).collect() == []
    (row,) = manifest.verify_rows(spark.createDataFrame([(1, None, h("a"), h("a"))], schema)).collect()
    assert (row.subroot, row.root, row.proof, row.folded_root) == (h("a"), h("a"), [], h("a"))


def test_digest_tells_nulls_and_borders_of_fields_apart(spark):
    rows = [("a", "bc", 1), ("ab", "c", 1), (None, "abc", 1), ("", "abc", 1), ("-", "abc", None), ("é" * 100_000, "", 1)]
    frame = spark.createDataFrame(rows, "a string, b string, c long")
    digests = [r[0] for r in frame.select(manifest.row_digest([F.col(c) for c in "abc"])).collect()]
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert digests == [h("".join(map(part, row))) for row in rows]


def test_documents_with_changed_letters_fail(spark, small_root):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    rows = manifest.document_manifest(spark, small_root).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r.doc_id].text or ""
        changed = crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text)
        assert r.verified == (not changed)
