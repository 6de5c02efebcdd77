"""The text operators on small made-up rows, against brute force, and on held-out documents."""

from __future__ import annotations

import itertools
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from chartwise.llm import decontamination, language, mixture, pseudonyms, token_count, toxicity
from chartwise.llm.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def ngrams(text: str | None) -> frozenset:
    words = WORD.findall(lower_ascii(text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def smallest_reachable(nodes: list[int], linked) -> dict[int, int]:
    """Brute force over all pairs."""
    label = {n: n for n in nodes}
    pairs = [p for p in itertools.combinations(nodes, 2) if linked(*p)]
    for _ in nodes:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.fixture(scope="module")
def similar_texts() -> dict[int, str | None]:
    """Made-up texts: chains of edited copies, a line that all share, and odd rows."""
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: dict[int, str | None] = {}
    for group in range(12):
        words = pick.choices(vocabulary, k=pick.randint(20, 90))
        for _ in range(pick.randint(1, 14)):
            words = list(words)
            words[pick.randrange(len(words))] = "edited"
            texts[len(texts) * 3 + 1] = " ".join(words) + " this line is in every one of them"
    for text in (None, "", " \n\t ", "one two", "One  TWO", "one two three", "é É", "x" * 5000, "a b c d e", "a b c d e f"):
        texts[len(texts) * 3 + 1] = text
    return texts


def test_pseudonyms_keep_format_links_and_invalid_numbers(spark):
    # All numbers and names are made up for this test.
    text = "mail Ann.Lee7@mail.example.com or +1 (555) 010-4477, card 4111 1111 1111 1111 not 4111 1111 1111 1112, from 10.2.3.4 not 10.2.3.400 on 1984-02-29 not 1984-02-30"
    docs = spark.createDataFrame([(1, text, "a"), (2, "again 4111 1111 1111 1111", "a"), (3, None, None), (4, "", "b"), (5, "only 3 words", "b")], DOCS)
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = rows[1].text
    assert rows[1].n_replaced == 5
    assert [rows[i].text for i in (3, 4, 5)] == [None, "", "only 3 words"]
    assert re.sub("[A-Za-z0-9]+", "x", new) == re.sub("[A-Za-z0-9]+", "x", text)
    for kept in ("not 4111 1111 1111 1112", "not 10.2.3.400", "not 1984-02-30", "@mail.example.com", "+1 ("):
        assert kept in new
    card = re.search(r"card ([\d ]+) not", new)[1]
    assert card != "4111 1111 1111 1111" and rows[2].text == f"again {card}"
    digits = [int(c) for c in reversed(card.replace(" ", ""))]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert re.search(r"on (19|20)\d\d-[01]\d-[0-3]\d not", new)


def test_different_values_get_different_pseudonyms(spark):
    addresses = spark.range(3000).selectExpr("id AS doc_id", "concat('10.0.', id div 256, '.', id % 256) AS text")
    assert pseudonyms.pseudonymise(addresses).select("text").distinct().count() == 3000


def test_mixture_reaches_targets_and_orders_positions(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(["w"] * pick.randint(0, 30)), pick.choice(["a", "b", "b", "b", "c", None])) for i in range(400)] + [(400, None, "a")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixture.mix_sources(docs).collect()
    total = sum(r["size"] for r in mixed)
    by_source = {}
    for r in mixed:
        assert r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions)
        assert r["size"] == len(WORD.findall(r.text or ""))
        by_source.setdefault(r.source, []).append(r)
    weight = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True))
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * total)
    level = max(own[0].target / weight[s] for s, own in by_source.items())
    for source, own in by_source.items():
        assert own[0].source_size == sum(r["size"] for r in own)
        assert own[0].target == pytest.approx(min(2 * own[0].source_size, level * weight[source]))
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    again = {r.doc_id: r.taken for r in mixture.mix_sources(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in mixed}
    order = [r.position for r in mixture.training_order(mixture.mix_sources(docs)).collect()]
    assert order == sorted(order)


def test_token_counts_follow_the_merge_ranks(spark, tmp_path):
    merges = [["h", "e"], ["l", "l"], ["he", "ll"], ["Ġ", "hell"], ["hell", "o"], ["a", "a"], ["aa", "aa"]]
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps({"model": {"merges": merges}, "added_tokens": [{"content": "<end>"}]}))
    texts = {"hello": 1, "hello hello": 3, "aaaaa": 2, "": 0, None: 0, "<end>hello<end>": 3, "a" * 4001: 1001, "é": 2}
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    rows = token_count.count_tokens(docs, str(path)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [*texts.values()]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in rows] == [n > 1024 for n in texts.values()]


def test_benchmark_items_are_found_with_some_edits_and_nothing_else(spark):
    pick = random.Random(8)
    vocabulary = [f"word{i}" for i in range(3000)]
    items = [pick.choices(vocabulary, k=k) for k in (8, 15, 40, 60)]
    around = lambda words: " ".join(pick.choices(vocabulary, k=200) + words + pick.choices(vocabulary, k=50))
    edited = [w for i, w in enumerate(items[2]) if i not in (5, 20)] + ["more"]
    rows = [(i, around(item), None) for i, item in enumerate(items)]
    rows += [(10, around(edited), None), (11, around([w.upper() + "!!" for w in items[3]]), None), (12, around([]), None), (13, None, None), (14, "", None)]
    rows += [(15, around(items[3][:25]), None)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None), (8, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, DOCS), table).selectExpr("doc_id", "inline(leaks)").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3), (10, 2), (11, 3)}
    assert {r.start for r in found if r.doc_id < 10} == {200}


def test_languages_of_held_out_documents(spark, root):
    docs = read_table(spark, root, "documents")
    right = language.identify_languages(docs, language.fit_language_model(docs)).join(docs, "doc_id").where("held_out AND lang IS NOT NULL AND n_chars > 30")
    assert right.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark, root):
    model = language.fit_language_model(read_table(spark, root, "documents"))
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 — “3”", None), (4, "é", None)], DOCS)
    rows = {r.doc_id: r for r in language.identify_languages(odd, model).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[4].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_toxicity_of_held_out_documents_and_its_sentences(spark):
    # Made-up words; "grubble" and its forms stand for insults.
    pick = random.Random(2)
    vocabulary = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in ("ran", "lis", "mon", "tek")]
    rows, labels = [], []
    for i in range(1200):
        sentences = [pick.choices(vocabulary, k=8) for _ in range(pick.randint(1, 30))]
        toxic = i % 4 == 0
        if toxic:
            pick.choice(sentences)[3] = "grubble" + pick.choice(["", "s", "rly", "head"])
        rows.append((i, ". ".join(map(" ".join, sentences)), None))
        labels.append((i, int(toxic)))
    rows += [(5000, None, None), (5001, "", None)]
    docs, table = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, table)).collect()
    wrong = [r.doc_id for r in scored if r.predicted != int(r.doc_id < 1200 and r.doc_id % 4 == 0)]
    assert len(wrong) <= 12
    for r in scored:
        for place in r.offending:
            assert "grubble" in r.text[place.start : place.start + place.length] or r.doc_id in wrong


def test_without_labels_no_language_is_known(spark):
    rows = [(1, "some text", None), (1, "some text", None), (2, None, "en"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.fit_language_model(docs)).collect()
    assert [(r.doc_id, r.lang_pred, r.score) for r in found] == [(doc, "und", 0.0) for doc, _, _ in rows]
    assert language.identify_languages(docs.where("false"), None).collect() == []
