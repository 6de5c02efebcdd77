"""Tell a text's language: first its family, then the language within the family.

Every two families, and every two languages of one family, are separated by a
linear support vector machine over the text's byte trigrams. A text goes to the
class that wins most of its duels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.tables import read_table
from chartwise.llm.training import held_out, labelled_sample
from chartwise.llm.words import LETTERS, PIECE, text_buffer

#: Language codes by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "indic": ("bn", "hi", "mr", "pa", "ur"),
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"
#: Trigrams share this many weights per machine.
FEATURES = 4096
#: Documents per language that the machines are fitted on, at most.
PER_LANGUAGE = 600

#: Letters keep their byte, all others count as blank.
CODES = np.where(LETTERS, np.arange(256), 0).astype(np.uint32)


def trigrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of (text index, feature) for every trigram around a letter, lower-cased, with no trigram across texts."""
    data, offsets = text_buffer(pc.utf8_lower(column))
    for at in range(0, len(data), PIECE):
        codes = CODES[data[max(at - 1, 0) : at + PIECE + 1]]
        middle = codes[1:-1]
        feature = (codes[:-2] * np.uint32(0x9E3779B1) ^ middle * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        there = np.flatnonzero(middle)
        where = there + max(at - 1, 0) + 1
        yield where, (feature[there] >> np.uint32(20)).astype(np.int64), offsets


def frequencies(column: pa.Array) -> np.ndarray:
    """One row per text: the share of each trigram feature, times 100."""
    out = np.zeros((len(column), FEATURES), np.float32)
    for where, feature, offsets in trigrams(column):
        text = np.searchsorted(offsets, where, "right") - 1
        np.add.at(out, (text, feature), 1)
    return out * (100 / np.maximum(out.sum(axis=1, keepdims=True), 1))


def fit_machine(x: np.ndarray, y: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> np.ndarray:
    """Weights and, last, the bias of a linear machine with squared hinge loss; ``y`` is 1 or -1.

    Both classes weigh the same. Accelerated gradient steps, of a length that the data bound.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    step = 1 / (2 * (share * (x * x).sum(axis=1)).sum() + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        slack = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - step * (penalty * ahead - 2 * ((share * y * slack) @ x))
        ahead, w = new + (new - w) * (k / (k + 3)), new
    return w


class LanguageModel:
    """Duels between families, then between the languages of each family."""

    def __init__(self, x: np.ndarray, labels: np.ndarray) -> None:
        self.languages = sorted(set(labels.tolist()))
        family = {code: FAMILY.get(code, code) for code in self.languages}
        self.families = sorted(set(family.values()))
        self.members = {f: [i for i, code in enumerate(self.languages) if family[code] == f] for f in self.families}
        own = np.array([self.families.index(family[code]) for code in labels.tolist()])
        index = np.array([self.languages.index(code) for code in labels.tolist()])
        duels = [(own, a, b, True) for a, b in combinations(range(len(self.families)), 2)]
        duels += [(index, a, b, False) for members in self.members.values() for a, b in combinations(members, 2)]
        self.duels = [(a, b, top) for _, a, b, top in duels]
        fitted = [fit_machine(x[(of == a) | (of == b)], np.where(of == a, 1, -1)[(of == a) | (of == b)].astype(np.float32)) for of, a, b, _ in duels]
        self.weights = np.array(fitted, np.float32).reshape(len(duels), FEATURES + 1)

    def margins(self, column: pa.Array) -> np.ndarray:
        """One row per text with the margin of each duel."""
        sums, n = np.zeros((len(column), len(self.duels))), np.zeros(len(column))
        for where, feature, offsets in trigrams(column):
            first = np.searchsorted(where, offsets)
            filled = np.flatnonzero(np.diff(first))
            if not len(filled):
                continue
            n[filled] += np.diff(first)[filled]
            for k, weights in enumerate(self.weights):
                sums[filled, k] += np.add.reduceat(weights[feature], first[filled])
        return sums * (100 / np.maximum(n, 1))[:, None] + self.weights[:, -1]

    def _winner(self, margins: np.ndarray, candidates: list[int], top: bool) -> tuple[np.ndarray, np.ndarray]:
        """The candidate with most duels won, then the largest margins, and its closest duel."""
        points, closest = np.zeros((len(margins), len(candidates))), np.full((len(margins), len(candidates)), 20.0)
        for k, (a, b, level) in enumerate(self.duels):
            if level == top and a in candidates and b in candidates:
                for c, sign in ((candidates.index(a), 1), (candidates.index(b), -1)):
                    own = sign * margins[:, k]
                    points[:, c] += (own > 0) + np.tanh(own) * 1e-3
                    closest[:, c] = np.minimum(closest[:, c], own)
        best = points.argmax(axis=1)
        return np.array(candidates)[best], closest[np.arange(len(best)), best]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text; ``und`` and 0 for one without letters."""
        margins = self.margins(column)
        family, closest = self._winner(margins, [*range(len(self.families))], True)
        language = np.zeros(len(family), int)
        for f, name in enumerate(self.families):
            rows = np.flatnonzero(family == f)
            language[rows], margin = self._winner(margins[rows], self.members[name], False)
            closest[rows] = np.minimum(closest[rows], margin)
        ascii_letter = pc.fill_null(pc.match_substring_regex(column, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
        letters = [known or any(map(str.isalpha, column[i].as_py() or "")) for i, known in enumerate(ascii_letter)]
        names = [self.languages[i] if there else UNKNOWN for i, there in zip(language, letters, strict=True)]
        return names, np.where(letters, 1 / (1 + np.exp(-2 * closest)), 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) per row of ``docs`` (doc_id, text, ...), repeated rows included.

    NULL texts are ``und`` with score 0, and so are all texts where there is no model.
    """
    if model is None:
        return docs.select("doc_id", held_out().alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                names, scores = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(predicted, "doc_id long, held_out boolean, lang_pred string, score double")


def fit_language_model(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit on ``docs`` (doc_id, text, lang): at most ``per_language`` rows of each language, none held out.

    Without any row to learn from there is no model.
    """
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)
    if not len(sample):
        return None
    return LanguageModel(np.vstack([frequencies(c) for c in sample["text"].chunks]), sample["label"].to_numpy())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, root, "documents")
    return identify_languages(docs, fit_language_model(docs))
