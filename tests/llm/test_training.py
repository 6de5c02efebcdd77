"""Samples of labelled documents, made up for these tests."""

from __future__ import annotations

import zlib
from collections import Counter

from chartwise.llm.training import LONGEST, labelled_sample


def test_samples_hold_enough_documents_of_each_label_and_each_once(spark):
    texts = [(i, f"text {i}") for i in range(4000)]
    repeated = [(7, "text 7")] * 500 + [(8, "another text 8"), (3999, None), (None, "no id")]
    labels = [(i, int(i % 8 == 0)) for i in range(4000)] + [(7, 0)] * 500 + [(None, 1), (9, None)]
    docs = spark.createDataFrame(texts + repeated, "doc_id long, text string")
    table = spark.createDataFrame(labels, "doc_id long, label int")
    sample = labelled_sample(docs, table, 300)
    assert Counter(sample["label"].to_pylist()) == {0: 300, 1: 300}
    assert len(set(sample["text"].to_pylist())) == 600
    whole = labelled_sample(docs, table, 10_000)
    free = {i for i in range(4000) if zlib.crc32(str(i).encode()) % 5}
    assert set(whole["text"].to_pylist()) == {"another text 8" if i == 8 else f"text {i}" for i in free}
    assert labelled_sample(docs.limit(0), table, 300).num_rows == labelled_sample(docs, table.limit(0), 300).num_rows == 0


def test_very_long_texts_are_not_learned_from(spark):
    docs = spark.createDataFrame([(i, "x" * (LONGEST + i - 3)) for i in range(1, 7)], "doc_id long, text string")
    table = docs.selectExpr("doc_id", "1 AS label")
    free = [i for i in range(1, 4) if zlib.crc32(str(i).encode()) % 5]
    assert labelled_sample(docs, table, 10).num_rows == len(free)
