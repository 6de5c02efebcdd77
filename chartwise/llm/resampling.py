"""Draw the documents whose wording is closest to a target collection, by importance resampling.

Each document's words and word pairs fall into hashed buckets. A bucket's gain says
how much more often the target uses it than the corpus does, and a document's weight
is the mean gain of its n-grams. Random noise with a Gumbel distribution, drawn from
the document's id, turns the highest scores into a sample without replacement.

N-grams are interned a few megabytes of text at a time: an open-addressed NumPy table
gives equal n-grams one slot, so that checksums are taken once per distinct n-gram, and
every occurrence looks up the gain of its slot.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartwise.llm.storage import stored
from chartwise.llm.tables import read_table
from chartwise.llm.words import ALPHANUMERIC, text_buffer
from chartwise.operators.ranks import with_row_number

#: Texts are interned in runs of about so many bytes; a longer text makes a run of its own.
RUN_BYTES = 1 << 20

#: Words are runs of letters, digits and all characters beyond ASCII; other bytes separate them.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


class Spans(NamedTuple):
    """N-grams as stretches of a buffer, and how many each text has."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    words: np.ndarray


def ngram_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """All words and pairs of neighbouring words of each text, text by text.

    The words are laid out anew with one space between them, so a pair is one stretch too.
    """
    n_texts = len(offsets) - 1
    # A blank in front of every text keeps words of two texts apart.
    spaced = np.full(len(data) + n_texts + 1, 32, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(1, n_texts + 1), np.diff(offsets))] = LOWER[data]
    inside = ALPHANUMERIC[spaced]
    after = np.zeros(len(spaced), bool)
    after[1:] = inside[:-1] & ~inside[1:]
    kept = inside | after
    place = np.cumsum(kept) - 1
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    starts, ends = place[first], place[after]
    spaced[after] = 32
    joined = np.concatenate([spaced[kept], np.zeros(8, np.uint8)])
    words = np.diff(np.searchsorted(first, np.append(offsets[:-1] + np.arange(n_texts), len(spaced))))
    last = np.cumsum(words) - 1  # the last word of a text begins no pair
    begins_pair = np.ones(len(starts), bool)
    begins_pair[last[words > 0]] = False
    counts = words + np.maximum(words - 1, 0)
    order = np.repeat(np.arange(len(starts)), 1 + begins_pair)
    second = np.zeros(len(order), np.int64)
    second[1:] = order[1:] == order[:-1]
    return Spans(joined, starts[order], ends[order + second] - starts[order], counts, words)


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _lanes(data: np.ndarray, kind: str) -> np.ndarray:
    """The number that begins at each byte of the buffer."""
    size = np.dtype(kind).itemsize
    return np.ndarray((len(data) - size + 1,), kind, data, strides=(1,))


def xxhash64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """xxHash64 of stretches of a buffer that ends in eight spare bytes: the short ones at once, others singly."""
    eight, four = _lanes(data, "<u8"), _lanes(data, "<u4")
    h = P5 + lengths.astype(np.uint64)
    at, left = starts.copy(), lengths.copy()
    for _ in range(3):
        i = np.flatnonzero(left >= 8)
        if not len(i):
            break
        h[i] = _rotated(h[i] ^ (_rotated(eight[at[i]] * P2, 31) * P1), 27) * P1 + P4
        at[i] += 8
        left[i] -= 8
    i = np.flatnonzero(left >= 4)
    h[i] = _rotated(h[i] ^ (four[at[i]].astype(np.uint64) * P1), 23) * P2 + P3
    at[i] += 4
    left[i] -= 4
    for _ in range(3):
        i = np.flatnonzero(left > 0)
        h[i] = _rotated(h[i] ^ (data[at[i]].astype(np.uint64) * P5), 11) * P1
        at[i] += 1
        left[i] -= 1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(lengths >= 32):
        h[i] = xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]].tobytes())
    return h


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the stretches from ``a`` and from ``b`` on, equally long, hold the same bytes."""
    eight = _lanes(data, "<u8")
    same = np.ones(len(a), bool)
    i, done = np.arange(len(a)), 0
    while len(i := i[same[i] & (lengths[i] > done)]):
        rest = np.minimum(lengths[i] - done, 8).astype(np.uint64)
        unused = (np.uint64(8) - rest) * np.uint64(8)
        same[i] = (eight[a[i] + done] ^ eight[b[i] + done]) << unused == 0
        done += 8
    return same


def intern(spans: Spans, hashes: Callable[..., np.ndarray] = xxhash64) -> tuple[np.ndarray, np.ndarray]:
    """The table slot of every n-gram, equal for equal n-grams only, and per slot the n-gram that took it or -1.

    Every n-gram looks at the slot of its key, then at the next ones, until it finds a
    free one or one that holds the same bytes. All n-grams take each step together.
    """
    n = len(spans.starts)
    size = 1 << max(3, (2 * n).bit_length())
    keys = hashes(spans.data, spans.starts, spans.lengths)
    owner = np.full(size, -1, np.int64)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    open_ = np.arange(n)
    while len(open_):
        at = slots[open_]
        free = owner[at] < 0
        owner[at[free]] = open_[free]
        held = owner[at]
        equal = (keys[held] == keys[open_]) & (spans.lengths[held] == spans.lengths[open_])
        i = np.flatnonzero(equal)
        equal[i] = same_bytes(spans.data, spans.starts[held[i]], spans.starts[open_[i]], spans.lengths[open_[i]])
        open_ = open_[~equal]
        slots[open_] = (slots[open_] + 1) & (size - 1)
    return slots, owner


def slot_buckets(spans: Spans, owner: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each taken slot: the CRC-32 of its n-gram modulo ``buckets``."""
    out = np.zeros(len(owner), np.int64)
    taken = np.flatnonzero(owner >= 0)
    joined, begin = spans.data.tobytes(), spans.starts[owner[taken]]
    end = begin + spans.lengths[owner[taken]]
    out[taken] = [crc32(joined[a:b]) % buckets for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
    return out


def text_runs(texts: pa.Array) -> Iterator[tuple[int, int, Spans]]:
    """The n-grams of consecutive texts (from, to), about ``RUN_BYTES`` at a time; NULL counts as empty."""
    data, offsets = text_buffer(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, "right")) - 1)
        yield at, to, ngram_spans(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of column ``text`` fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, spans in text_runs(batch.column("text")):
                slots, owner = intern(spans)
                held = np.bincount(slots, minlength=len(owner))
                np.add.at(total, slot_buckets(spans, owner, buckets), held)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toLocalIterator():
        counts[row[0]] = row[1]  # at most one row per bucket
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) per row of ``docs``: the mean gain of its n-grams, rounded down, or 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, spans in text_runs(batch.column("text")):
                slots, owner = intern(spans)
                gain = shared.value[slot_buckets(spans, owner, len(shared.value))]
                sums = np.concatenate([[0], np.cumsum(gain[slots])])
                ends = np.cumsum(spans.counts)
                weight = (sums[ends] - sums[ends - spans.counts]) // np.maximum(spans.counts, 1)
                columns = [pa.array(c.astype(np.int64)) for c in (spans.words, spans.counts, weight)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, to - at).cast(pa.int64()), *columns], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those most like ``target`` first.

    Returns (doc_id, n_features, weight, score, rank) per row of ``docs`` (doc_id, text);
    ``rank`` counts the drawn ones from 1 and is NULL for all others. ``target`` needs a column
    ``text``. NULL and empty texts have no n-grams, weight 0, and are never drawn. Equal scores
    go by the smaller id, NULL ids last; rows that repeat an id share its noise and are drawn
    each for itself. Without target texts all buckets are measured against an even spread.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    noise = f"(conv(substr(sha2(concat('{seed}:', coalesce(cast(doc_id AS string), '')), 256), 1, 8), 16, 10) + 0.5D) / 4294967296D"
    scored = stored(weigh(docs, gains).withColumn("score", F.expr(f"weight + floor(-1000 * ln(-ln({noise})))")), "scores")
    fits = F.col("n_words") >= min_words
    drawn = scored.where(fits).count() * percent // 100
    ranked = with_row_number(scored, [fits.desc(), F.desc("score"), F.asc_nulls_last("doc_id")])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def drawn_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of all documents, those most like the benchmark texts."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
