"""Benchmark items in made-up texts, edited as far as the limit allows."""

from __future__ import annotations

import random

from chartwise.llm import decontamination


def leaks_of(spark, texts: list[str], items: list[str]) -> set[tuple[int, int]]:
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, table).selectExpr("doc_id", "inline(leaks)").collect()}


def test_every_item_with_a_fifth_of_its_words_edited_is_found(spark):
    pick = random.Random(6)
    vocabulary = [f"word{i}" for i in range(3000)]
    items, texts = [], []
    for i in range(600):
        words = pick.choices(vocabulary, k=pick.randint(8, 60))
        items.append(" ".join(words))
        for at in sorted(pick.sample(range(len(words)), len(words) // 5), reverse=True):
            words[at : at + 1] = pick.choice([[], [f"new{i}"], [f"new{i}"], [words[at], f"new{i}"]])
        texts.append(" ".join(pick.choices(vocabulary, k=40) + words + pick.choices(vocabulary, k=40)))
    assert leaks_of(spark, texts, items) == {(i, i) for i in range(600)}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = ["Who wrote Hamlet?", "name the largest ocean on earth", "世界上最高的山是哪一座", "ประเทศไทย", "!?"]
    texts = [
        "they asked who wrote hamlet and left", "please name the deepest ocean on earth now", "请问世界上最高的山峰是哪一座呢",
        "ในประเทศไทยมี", "who wrote the hamlet", "世界上有很多山", "name an ocean",
    ]
    assert leaks_of(spark, texts, items) == {(i, i) for i in range(4)}


def fewest_edits(item: list[str], text: list[str]) -> int:
    """Word edits that turn ``item`` into the most similar stretch of ``text``."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text):
            row.append(min(above[j] + (word != other), above[j + 1] + 1, row[j] + 1))
    return min(row)


def test_leaks_equal_a_comparison_of_all_pairs(spark):
    # Items of few different words, so that many come close to the limit of a fifth.
    pick = random.Random(9)
    vocabulary = [f"word{i}" for i in range(40)]
    items = [pick.choices(vocabulary, k=pick.randint(1, 25)) for _ in range(60)]
    texts = []
    for _ in range(150):
        words = list(pick.choice(items))
        for _ in range(pick.randint(0, 6)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        texts.append(pick.choices(vocabulary, k=pick.randint(0, 15)) + words + pick.choices(vocabulary, k=pick.randint(0, 15)))
    right = {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items) if fewest_edits(item, text) <= len(item) // 5}
    found = leaks_of(spark, [" ".join(t) for t in texts], [" ".join(i) for i in items])
    assert found <= right and len(found) >= 0.99 * len(right)


def test_nothing_leaks_from_an_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "some text", "kept"), (2, None, None)], "doc_id long, text string, item_id string")
    for items in ([], [(1, None), (None, "some text"), (3, "?!")]):
        table = spark.createDataFrame(items, "item_id long, text string")
        assert [r.leaks for r in decontamination.find_leaks(docs, table).collect()] == [[], []]
