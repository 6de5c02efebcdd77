"""Importance resampling against a plain Python version, word by word."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import xxhash

from chartwise.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string"


def ngrams(text: str | None) -> tuple[int, list[str]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def expected(docs: list[tuple], target: list[str | None], percent: int, least: int, buckets: int) -> list[tuple]:
    bucket = lambda ngram: crc32(ngram.encode()) % buckets
    corpus, wanted = (Counter(bucket(g) for t in texts for g in ngrams(t)[1]) for texts in ([t for _, t in docs], target))
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    rows = []
    for doc, text in docs:
        n, found = ngrams(text)
        weight = sum(gain(bucket(g)) for g in found) // len(found) if found else 0
        noise = (int(sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((doc, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
    drawn = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = Counter()
    out = []
    for i, (doc, n, *rest) in enumerate(drawn + [r for r in rows if r[1] < least]):
        ranks[doc] += 1
        out.append((doc, *rest, i + 1 if i < len(drawn) * percent // 100 else None))
    return out


def test_matches_plain_python(spark):
    pick = random.Random(3)
    vocabulary = ["the", "The", "sea", "été", "x1", "42", "naïve", "世界", "ÀB", "a" * 40, "ocean", "I"]
    texts = ["".join(pick.choice(vocabulary) + pick.choice([" ", "  ", ", ", "-", "\n", " ", "..."]) for _ in range(pick.randint(0, 60))) for _ in range(150)]
    docs = [*enumerate([*texts, None, "", "...", "word", " lead", "end", "x" * 300_000, "many words " * 150_000])]
    docs += [(3, texts[3]), (None, texts[5])]  # a repeated row and one without id
    target = ["the deep sea ocean", None, "", "ocean ocean 42"]
    frame = spark.createDataFrame(docs, SCHEMA).selectExpr("*", "1 AS n_words", "2 AS rank")
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, min_words=8, buckets=97)
    key = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(docs, target, 40, 8, 97), key=key)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "one two three")], SCHEMA)
    assert resampling.resample(nothing, some).collect() == []
    assert [tuple(r) for r in resampling.resample(some, nothing, percent=100, min_words=1).select("doc_id", "rank").collect()] == [(1, 1)]


def test_hashes_equal_the_library():
    data = np.frombuffer(bytes(range(256)) * 2 + bytes(8), np.uint8)
    lengths = np.arange(80)
    starts = lengths * 3
    found = resampling.xxhash64(data, starts, lengths).tolist()
    assert found == [xxhash.xxh64_intdigest(data[a : a + n].tobytes()) for a, n in zip(starts, lengths, strict=True)]


def test_equal_keys_of_different_words_stay_apart():
    texts = [b"one two one three two one", b"four one", b""]
    offsets = np.cumsum([0, *map(len, texts)])
    spans = resampling.ngram_spans(np.frombuffer(b"".join(texts), np.uint8), offsets)
    text = spans.data.tobytes()
    ngrams = [text[a : a + n] for a, n in zip(spans.starts, spans.lengths, strict=True)]
    assert Counter(ngrams)[b"one"] == 4 and b"one four" not in ngrams and spans.counts.tolist() == [11, 3, 0]
    slots, owner = resampling.intern(spans, lambda data, starts, lengths: np.full(len(starts), 5, np.uint64))
    assert len(set(zip(slots.tolist(), ngrams, strict=True))) == len(set(ngrams)) == len(set(slots.tolist()))
    assert (owner >= 0).sum() == len(set(ngrams))
