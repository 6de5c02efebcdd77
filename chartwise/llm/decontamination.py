"""Find benchmark items that occur in documents, exactly or with a few words changed.

An item occurs where at most a fifth of its words must be edited to find it in the
text. Two sequences within a small edit distance get close in Hamming distance
by a shared random walk (the CGK embedding): each step emits the current word, and
the word itself decides with that step's random function whether to move on.
Item-sized windows of a text and items whose walks agree on a few sampled steps
are compared word by word, so nothing beyond the limit is reported. An edit early in
a window can throw a walk off for good, so several independent walks are sampled
a few times each; their numbers follow from the wanted recall.

Only windows that can hold an item are embedded: one edit destroys two pairs of
neighbouring words at most, so enough pairs must come from the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.tables import read_table
from chartwise.llm.words import ALPHANUMERIC, Words, mix, text_buffer, words

#: Share of an item's words that may differ.
EDITS = 0.2
#: Characters of scripts without spaces between words count as words, and the first bytes that they have in UTF-8.
SPACELESS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
SPACELESS_BYTES = np.zeros(256, dtype=bool)
SPACELESS_BYTES[[0xE0, 0xE1, *range(0xE3, 0xEB), 0xEF, 0xF0]] = True
#: Independent random walks, samplings of each, and steps that a sampling compares. Of items with a
#: fifth of their words edited, at least 99 % are found so; exact ones always are.
WALKS, SAMPLINGS, SAMPLED = 8, 6, 2
#: Items up to so many times as long as the shortest of their class share its windows.
CLASS = 1.25
#: Items that are broadcast at once; a larger benchmark takes several passes.
ITEMS = 50_000
#: Pairs of words are looked up by so many bits of their hash.
SLOT_BITS = 24
#: Windows with an item to compare that are gathered at once, give or take the items that one window meets.
CANDIDATES = 1 << 18
#: Words of text that are compared at once.
COMPARED = 1 << 20
TEXTS = 1000
LEAKS = "array<struct<item_id: bigint, edits: int, start: int, length: int>>"


def word_hashes(column: pa.Array | pa.ChunkedArray):
    column = pc.utf8_lower(column)
    if SPACELESS_BYTES[text_buffer(column)[0]].any():
        column = pc.replace_substring_regex(column, SPACELESS, r" \1 ")
    return words(*text_buffer(column), ALPHANUMERIC)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A table position for each word and its successor."""
    return _slots(mix(hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0))))


def walk(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int, turn: int) -> np.ndarray:
    """The words that random walk number ``turn`` emits from each start; 0 past the end."""
    out = np.zeros((steps, len(starts)), np.uint64)
    at = starts.copy()
    for step in range(steps):
        word = np.where(at < ends, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
        out[step] = word
        at += (mix(word + np.uint64((turn * steps + step) * 2 + 1)) & np.uint64(1)).astype(np.int64)
    return out


def signatures(hashes: np.ndarray, starts: np.ndarray, size: int, ends: np.ndarray, exact: bool) -> Iterator[np.ndarray]:
    """One hash per window of ``size`` words and sampling; where no edit is allowed, one sampling will do.

    Each sampling takes its steps from different parts of the window, so that
    items which only share a phrase seldom agree.
    """
    steps = max(SAMPLED, 2 * size)
    choice = np.random.default_rng(size)
    parts = np.linspace(0, steps, SAMPLED + 1).astype(int)
    for turn in range(1 if exact else WALKS):
        walked = walk(hashes, starts, np.minimum(starts + size, ends), steps, turn)
        for _ in range(1 if exact else SAMPLINGS):
            total = np.zeros(len(starts), np.uint64)
            for low, high in zip(parts[:-1], parts[1:], strict=True):
                total = mix(total * np.uint64(5) + walked[choice.integers(low, high)])
            yield total


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges low..high, and which range each is from."""
    count = high - low
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) - (np.cumsum(count) - count - low)[owner], owner


def edits_within(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row by row, the fewest word edits that turn the item into some stretch of the text, and where that ends."""
    place = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(texts), len(place)), np.int32)
    for i in range(items.shape[1]):
        new = np.full_like(row, i + 1)
        np.minimum(row[:, :-1] + (texts != items[:, i : i + 1]), row[:, 1:] + 1, out=new[:, 1:])
        row = np.minimum.accumulate(new - place, axis=1) + place
    return row.min(axis=1), row.argmin(axis=1)


class Benchmark:
    """The items' word sequences, in classes of similar length, with their signatures."""

    def __init__(self, items: pa.Table) -> None:
        found = word_hashes(items["text"])
        self.hashes, self.first, self.ids = found.hashes, found.first[:-1], items["item_id"].to_numpy()
        self.n = np.diff(found.first)
        self.most = np.floor(EDITS * self.n).astype(np.int64)
        self.pairs = np.zeros(1 << SLOT_BITS, dtype=bool)
        self.pairs[_pairs(self.hashes)] = True
        self.classes = []
        left = np.flatnonzero(self.n)
        while len(left):
            size = int(self.n[left].min())
            exact = self.most[left] == 0
            inside = (self.n[left] <= CLASS * size) & (exact == (int(EDITS * size) == 0))
            own, left = left[inside], left[~inside]
            most = int(self.most[own].max())
            tables = []
            for signature in signatures(self.hashes, self.first[own], size, found.first[own + 1], most == 0):
                order = np.argsort(signature)
                tables.append((signature[order], own[order]))
            self.classes.append((size, most, tables))

    def leaks(self, column: pa.Array) -> list[list[dict[str, int]]]:
        """The items found in each text; start and length count words."""
        out: list[list[dict[str, int]]] = [[] for _ in range(len(column))]
        found = word_hashes(column)
        if not len(found.hashes):
            return out
        text = np.repeat(np.arange(len(column)), np.diff(found.first))
        known = np.concatenate([[0], np.cumsum(self.pairs[_pairs(found.hashes)])])
        done = np.zeros(0, np.int64)
        for start, item in self._candidates(found, text, known):
            pair = text[start] * len(self.ids) + item
            # one comparison covers all windows that begin within an item's edits of each other
            start = np.maximum(start - start % np.maximum(self.most[item], 1), found.first[text[start]])
            begin, end = self._around(text[start], item, start, found.first)
            open_ = ~np.isin(pair, done) & (known[end] - known[begin] >= self.n[item] - 1 - 2 * self.most[item])
            # the start that most samplings agree on comes first; the others matter only if the item isn't there
            (pair, start, item), agree = np.unique(np.stack([pair, start, item])[:, open_], axis=1, return_counts=True)
            order = np.lexsort([start, -agree, pair])
            pair, start, item = pair[order], start[order], item[order]
            lead = np.ones(len(pair), dtype=bool)
            lead[1:] = pair[1:] != pair[:-1]
            for chosen in (np.flatnonzero(lead), np.flatnonzero(~lead)):
                chosen = chosen[~np.isin(pair[chosen], done)]
                new: dict[int, dict[str, int]] = {}
                for i, edits, at in self._verified(text[start[chosen]], item[chosen], start[chosen], found):
                    index = int(chosen[i])
                    own = int(item[index])
                    new.setdefault(int(pair[index]), {"item_id": int(self.ids[own]), "edits": edits, "start": at, "length": int(self.n[own])})
                for key, leak in new.items():
                    out[key // len(self.ids)].append(leak)
                done = np.append(done, np.fromiter(new, np.int64, len(new)))
        return out

    def _candidates(self, found: Words, text: np.ndarray, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts of windows, and the items that a sampling agrees with there, a bounded number at once."""
        met, held = [], 0
        for size, most, tables in self.classes:
            stop = np.minimum(np.arange(len(text)) + size - 1, len(text))
            starts = np.flatnonzero(known[stop] - known[:-1] >= size - 1 - 2 * most)
            windows = signatures(found.hashes, starts, size, found.first[text[starts] + 1], most == 0)
            for signature, (keys, items) in zip(windows, tables, strict=True):
                low, high = (np.searchsorted(keys, signature, side) for side in ("left", "right"))
                hit = np.flatnonzero(high > low)
                part = np.cumsum(high[hit] - low[hit]) // CANDIDATES
                for own in np.split(hit, np.flatnonzero(np.diff(part)) + 1):
                    at, owner = _ranges(low[own], high[own])
                    met.append((starts[own[owner]], items[at]))
                    held += len(at)
                    if held >= CANDIDATES:
                        yield tuple(map(np.concatenate, zip(*met, strict=True)))
                        met, held = [], 0
        if held:
            yield tuple(map(np.concatenate, zip(*met, strict=True)))

    def _around(self, t: np.ndarray, item: np.ndarray, start: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretch of text ``t`` that can hold the item if it begins near ``start``."""
        return np.maximum(start - self.most[item], first[t]), np.minimum(start + self.n[item] + 3 * self.most[item], first[t + 1])

    def _verified(self, t: np.ndarray, item: np.ndarray, start: np.ndarray, found: Words) -> Iterator[tuple[int, int, int]]:
        """(index, edits, start in the text) of the places that really have their item."""
        begin, end = self._around(t, item, start, found.first)
        for n in np.unique(self.n[item]):
            same, most = np.flatnonzero(self.n[item] == n), int(EDITS * n)
            width = n + 4 * most
            step = max(1, COMPARED // width)
            for own in (same[i : i + step] for i in range(0, len(same), step)):
                at = begin[own, None] + np.arange(width)
                words_there = np.where(at < end[own, None], found.hashes[np.minimum(at, len(found.hashes) - 1)], np.uint64(0))
                edits, stop = edits_within(self.hashes[self.first[item[own], None] + np.arange(n)], words_there)
                first = np.maximum(begin[own] + stop - n - found.first[t[own]], 0)
                good = edits <= most
                yield from zip(own[good].tolist(), edits[good].tolist(), first[good].tolist(), strict=True)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with ``leaks``: the items of ``benchmark`` (item_id, text) found in each text.

    A leak has the item, the number of edited words, and about where it starts and
    how long it is, in words. Items of fewer than five words must occur exactly.
    NULL texts and items, and items without words, have none. In Chinese, Japanese,
    Thai, Lao, Khmer and Burmese each character is a word. An input column ``leaks``
    is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    passes = 1 + items.count() // ITEMS
    docs = docs.drop("leaks")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int32()), ("length", pa.int32())]))
    found = docs.withColumn("leaks", F.array().cast(LEAKS))
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(part) if len(part) else None)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, len(whole), TEXTS):
                    batch = whole.slice(at, TEXTS)
                    new = shared.value.leaks(batch["text"]) if shared.value else [[]] * len(batch)
                    earlier = batch["leaks"].to_pylist() if passes > 1 else [[]] * len(batch)
                    both = pa.array([a + b for a, b in zip(earlier, new, strict=True)], kind)
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-1], both], batch.schema.names)

        found = found.mapInArrow(searched, f"{fields}, leaks {LEAKS}")
    return found


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that has a benchmark item, with the item and its place."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, root, "benchmark")).selectExpr("doc_id", "inline(leaks)")
