"""Count the tokens that a byte-level BPE tokenizer gives for whole texts.

Merging needs only counts: a piece of text starts as one symbol per byte, and
every merge of two neighbours leaves one symbol fewer. A heap holds the adjacent
pairs by rank and a linked list the symbols, so a piece of n bytes takes
O(n log n) steps however long it is. No token ids are produced.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from chartwise.llm.tables import read_table

#: How byte-level vocabularies cut a text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that ends no run of white space always begins a new piece.
SINGLE_SPACE = regex.compile(r"(?<!\s) ")
BLANKS = "\t\n\v\f\r \x1c\x1d\x1e\x1f"
WIDE_BLANKS = "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: Counts kept per task; beyond, they start anew.
REMEMBERED = 400_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in such vocabularies: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class TokenCounter(dict):
    """Maps the text between two single spaces to its number of tokens, the space before it included."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def merged(self, piece: str) -> int:
        """Symbols left of one piece when no pair of neighbours can merge."""
        symbols = [self.symbols[b] for b in piece.encode()]
        n = left = len(symbols)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        ranks = self.ranks
        heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if (rank := ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two has merged since
            symbols[i], symbols[j] = a + b, ""
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i, symbols[i], symbols[k]))
            h = before[i]
            if h >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h, symbols[h], symbols[i]))
        return left

    def plain(self, text: str) -> int:
        return sum(map(self.merged, PIECES.findall(text)))

    def __missing__(self, part: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self.plain(f" {part}")
        if len(part) < 100:
            self[part] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text; strings of special tokens in it count as one each."""
        if self.special and (found := self.special.findall(text)):
            return len(found) + sum(map(self.count, filter(None, self.special.split(text))))
        blanks = BLANKS if text.isascii() else BLANKS + WIDE_BLANKS
        parts = SINGLE_SPACE.split(text) if any(f"{b} " in text for b in blanks) else text.split(" ")
        return (self.plain(parts[0]) if parts[0] else 0) + sum(map(self.__getitem__, parts[1:]))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per row of ``docs`` (doc_id, text, ...).

    ``tokenizer_file`` is the JSON description of a byte-level BPE tokenizer on
    the driver. NULL and empty texts have 0 bytes and tokens; repeated rows count
    each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer.value)
        for batch in batches:
            texts = batch.column("text")
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            n_tokens = pa.array([counter.count(t.as_py()) if t.is_valid else 0 for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, n_tokens, pc.greater(n_tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    return count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
