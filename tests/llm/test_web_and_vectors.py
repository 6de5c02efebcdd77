"""Web archives, address filter, vector join and the pipeline on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest
from chartwise.llm import url_filter, vector_join, web_archive
from tests.llm.test_text_operators import smallest_reachable


def test_archives_return_what_was_written(spark, tmp_path):
    rows = [(1, "http://A.example.com/x?q=1#f", "<p>é\r\n\r\n</p>"), (2, "http://b.example.com/", "same"), (3, None, "same"), (4, "no address", None), (5, "http://a.example.com/x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archives(pages, str(tmp_path / "archives"))
    found = web_archive.capture_histories(spark, str(tmp_path / "archives")).collect()
    payload = {p: (h or "").encode() for p, _, h in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found} == {p: (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode()) for p, b in payload.items()}
    assert {r.page_id: r.refers_to for r in found} == {1: None, 2: 3, 3: None, 4: 5, 5: None}
    assert {r.page_id for r in found if r.record_type == "revisit"} == {2, 4}
    keys = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert keys == sorted(keys)


def test_small_payloads_are_all_stored(spark, tmp_path):
    pages = spark.createDataFrame([(1, "", "ab"), (2, "", "ab"), (3, "", "long one"), (4, "", "long one")], "page_id long, url string, html string")
    web_archive.write_archives(pages, str(tmp_path / "archives"), shared_from=5)
    found = web_archive.capture_histories(spark, str(tmp_path / "archives")).collect()
    assert {r.page_id: r.record_type for r in found} == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_loser_tree_merges_like_a_sort():
    pick = random.Random(1)
    for _ in range(200):
        runs = [sorted((pick.randint(0, 9), i, j) for j in range(pick.randint(0, 6))) for i in range(pick.randint(0, 9))]
        assert [*web_archive.merge_runs(runs)] == sorted(x for run in runs for x in run)


def test_rules_decide_addresses_and_the_longest_wins(spark):
    expected = {
        "http://X.net/de/1": ("x.net", "/de/1", "net/", "block"),
        "http://a.example.net/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "http://example.com/de/1#x": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(expected)], "page_id long, url string")
    rows = url_filter.judge_urls(pages).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == expected


def test_templates_learn_from_labelled_pages(spark):
    rows = [(i, f"http://shop.example.org/{kind}/{i}", kind == "ads" if i % 2 else None) for kind in ("ads", "news") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, blocked boolean")
    judged = url_filter.judge_urls(pages).groupBy("template", "verdict").count().collect()
    assert {(r.template, r.verdict, r["count"]) for r in judged} == {("/ads/*", "block", 400), ("/news/*", "allow", 400)}


def test_vector_join_finds_the_links_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 40)
    monkeypatch.setattr(vector_join, "INTERVAL", 8)
    numbers = np.random.default_rng(4)
    centres = numbers.normal(size=(60, 12))
    x = (centres[numbers.integers(0, 60, 500)] + numbers.normal(size=(500, 12)) * 0.2).astype(np.float32)
    x[490:] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [1.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in vector_join.join_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert [found[i].n_links for i in range(500)] == (linked.sum(axis=1) - 1).tolist()
    label = smallest_reachable([*range(500)], lambda a, b: linked[a, b])
    assert {i: found[i].component_id for i in range(500)} == label
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(1000, 1006))


def test_archives_with_a_member_per_record_are_read_whole(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a.example.com/{i}", f"page {i}") for i in range(5)], "page_id long, url string, html string")
    web_archive.write_archives(pages.coalesce(1), str(tmp_path / "one"))
    (whole,) = (tmp_path / "one").glob("*.gz")
    records = gzip.decompress(whole.read_bytes()).split(b"WARC/1.1")[1:]
    (tmp_path / "many").mkdir()
    (tmp_path / "many" / "a.warc.gz").write_bytes(b"".join(gzip.compress(b"WARC/1.1" + r) for r in records))
    read = lambda name: [tuple(r) for r in web_archive.capture_histories(spark, str(tmp_path / name)).drop("archive").collect()]
    assert len(read("many")) == 5 and read("many") == read("one")
