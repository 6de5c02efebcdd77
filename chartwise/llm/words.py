"""Words of Arrow text columns as 64-bit hashes, computed for a whole batch at once.

A batch's texts lie one after another in a single buffer. All functions work on
that buffer with numpy, piece by piece, so that neither a batch of many texts
nor one very long text needs much more memory than the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _byte_values() -> np.ndarray:
    """A random-looking value per byte; A-Z share theirs with a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    return values


UP, DOWN, VALUES = _powers(BASE, PIECE), _powers(pow(BASE, -1, 1 << 64), PIECE), _byte_values()

#: Bytes that belong to words: everything but space and \t \n \v \f \r.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, *range(9, 14)]] = False

#: Bytes of letters: a-z, A-Z and every byte of a non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Letters and digits.
ALPHANUMERIC = LETTERS.copy()
ALPHANUMERIC[48:58] = True


class Words(NamedTuple):
    hashes: np.ndarray  # one per word, in text order
    starts: np.ndarray  # first byte in the buffer
    ends: np.ndarray  # byte after the last
    first: np.ndarray  # index of each text's first word, and the number of words at the end


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at.astype(np.int64) - int(at[0])


def _pieces(data: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive stretches of the buffer that cut no word; longer than PIECE only for one long word."""
    at, n = 0, len(data)
    while at < n:
        cut = min(at + PIECE, n)
        if cut < n:
            blanks = np.flatnonzero(~inside[data[at:cut]])
            if len(blanks):
                cut = at + int(blanks[-1]) + 1
            else:
                while cut < n and inside[data[cut]]:
                    cut += 1
        yield at, cut
        at = cut


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_BLANK) -> Words:
    """Split every text into runs of ``inside`` bytes; a word never spans two texts."""
    hashes, starts, ends = [], [], []
    for at, to in _pieces(data, inside):
        part = data[at:to]
        mask = inside[part]
        begin, end = mask.copy(), mask.copy()
        begin[1:] &= ~mask[:-1]
        end[:-1] &= ~mask[1:]
        edges = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at
        begin[edges] = mask[edges]
        edges = edges[edges > 0]
        end[edges - 1] = mask[edges - 1]
        first, last = np.flatnonzero(begin), np.flatnonzero(end)
        if not len(first):
            continue
        up, down = (UP, DOWN) if len(part) <= PIECE else (_powers(BASE, len(part)), _powers(pow(BASE, -1, 1 << 64), len(part)))
        sums = np.cumsum(VALUES[part] * up[: len(part)], dtype=np.uint64)
        before = np.where(first > 0, sums[first - 1], np.uint64(0))
        hashes.append(mix((sums[last] - before) * down[first]))
        starts.append(first + at)
        ends.append(last + at + 1)
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets))


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``size`` words of each text, in order, and where each text's runs begin.

    A text with fewer words has its whole sequence as one; a text without words has none.
    """
    n = np.diff(found.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    word = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    runs = word[:-size] * UP[1]
    for k in range(1, size):
        runs += word[k : k - size] * UP[k + 1]
    out = runs[np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], count)]
    for text in np.flatnonzero((n > 0) & (n < size)):
        own = word[found.first[text] : found.first[text + 1]]
        out[first[text]] = (own * UP[1 : len(own) + 1]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), first


def grouped_sets(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, ascending, and where each text's begin."""
    values = sort_each(values, first)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[first]


def sort_each(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A copy of ``values`` in which each text's own are sorted."""
    values = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        values[a:b].sort()
    return values
