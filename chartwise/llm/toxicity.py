"""Find toxic documents and the sentences that make them so.

Only whole documents are labelled. Each sentence gets a probability from its
words; a document is clean if all of its sentences are, so its own probability
is their noisy-or. Fitting that to the labels of documents teaches which
sentences offend. Some labels have no cause in the text: a constant chance of a
wrong label keeps them from raising the scores of long, harmless documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.tables import read_table
from chartwise.llm.training import held_out, labelled_sample
from chartwise.llm.words import LETTERS, Words, mix, text_buffer, words

#: Words and their beginnings share this many weights; the first stands for nothing.
FEATURES = 1 << 18
#: Bytes of the beginnings, which inflected and compound forms of a word have in common.
STEMS = (4, 6)
#: Labelled documents per label (toxic, harmless) that the model is fitted on, at most.
PER_LABEL = 2000
#: Chance that a harmless text is labelled toxic.
WRONG_LABEL = 0.03
#: A word can offend if so many different sentences of toxic documents have it, and so many times as many per document as in harmless ones.
EVIDENCE, RATIO = 12, 4.0
#: Logit of a sentence of unknown words: so low that thousands of them leave a document harmless.
HARMLESS = -12.0

LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)
SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[[ord(c) for c in ".!?\n"]] = True


def word_features(data: np.ndarray, found: Words) -> np.ndarray:
    """For each word a row of features: the word itself and each of its proper beginnings."""
    out = np.zeros((len(found.hashes), 1 + len(STEMS)), np.int32)
    out[:, 0] = found.hashes % np.uint64(FEATURES - 1) + np.uint64(1)
    stem = np.zeros(len(found.hashes), np.uint64)
    for k in range(max(STEMS)):
        stem = stem * np.uint64(256) + LOWER[data[np.minimum(found.starts + k, len(data) - 1)]]
        if k + 1 in STEMS:
            longer = found.ends - found.starts > k + 1
            out[longer, 1 + STEMS.index(k + 1)] = mix(stem[longer]) % np.uint64(FEATURES - 1) + np.uint64(1)
    return out


class Sentences:
    """The words of a batch of texts as features, grouped by sentence and text."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        data, offsets = text_buffer(column)
        found = words(data, offsets, LETTERS)
        ends = np.union1d(np.flatnonzero(SENTENCE_END[data]), offsets[1:-1])
        of = np.searchsorted(ends, found.starts, "right")
        self.feature = word_features(data, found)  # a row for each word
        self.first = np.flatnonzero(np.diff(of, prepend=-1))  # each sentence's first word
        self.sentence = np.cumsum(np.diff(of, prepend=of[:1]) > 0)  # of each word
        self.text = np.searchsorted(offsets, found.starts[self.first], "right") - 1  # of each sentence
        self.starts = found.starts[self.first] - offsets[self.text]
        self.ends = np.append(found.ends[self.first[1:] - 1], found.ends[-1:]) - offsets[self.text]
        self.n = len(offsets) - 1

    def sentences_with_word(self, chosen: np.ndarray) -> np.ndarray:
        """Per word feature, the different sentences of the ``chosen`` texts that have it; copies count once."""
        content = np.add.reduceat(mix(self.feature[:, 0].astype(np.uint64)), self.first)
        own = np.flatnonzero(chosen[self.text])
        once = np.zeros(len(self.first), dtype=bool)
        once[own[np.unique(content[own], return_index=True)[1]]] = True
        there = once[self.sentence]
        pairs = np.unique(self.sentence[there, None].astype(np.int64) * FEATURES + self.feature[there])
        return np.bincount(pairs % FEATURES, minlength=FEATURES) * (np.arange(FEATURES) > 0)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.feature].sum(axis=1), self.first) + HARMLESS if len(self.first) else np.zeros(0)

    def harm(self, logits: np.ndarray) -> np.ndarray:
        """-log of the probability that each text is harmless."""
        return np.bincount(self.text, np.logaddexp(0, logits), self.n)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, rounds: int = 120) -> np.ndarray:
    """A weight per word feature from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 1 or 0).

    Takes at most ``per_label`` documents of each label, none held out. Only words
    that toxic documents have clearly more often can get a weight.
    """
    sample = labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), per_label)
    weights, moved = np.zeros(FEATURES), np.zeros(FEATURES)
    if not len(sample):
        return weights
    toxic, batch = sample["label"].to_numpy() == 1, Sentences(sample["text"])
    worth = np.where(toxic, 1.0, max(toxic.sum(), 1) * 8 / max((~toxic).sum(), 1)) / max(toxic.sum(), 1)
    having = [batch.sentences_with_word(toxic == label) for label in (False, True)]
    telling = (having[1] >= EVIDENCE) & (having[1] * (~toxic).sum() >= RATIO * having[0] * toxic.sum())
    for _ in range(rounds):
        logits = batch.logits(weights)
        clean = np.exp(-batch.harm(logits))
        slope = np.where(toxic, -(1 - WRONG_LABEL) * clean / (1 - (1 - WRONG_LABEL) * clean), 1.0) * worth
        by_sentence = slope[batch.text] * (1 + np.tanh(logits / 2)) / 2
        gradient = np.bincount(batch.feature.ravel(), np.repeat(by_sentence[batch.sentence], batch.feature.shape[1]), FEATURES) * telling
        moved = 0.9 * moved + 0.1 * gradient * gradient
        weights = weights - 0.3 * gradient / np.sqrt(moved + 1e-16)
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``score``, ``predicted`` (1 from 0.5 on) and ``offending``.

    ``offending`` lists the sentences whose own probability reaches 0.5, as
    (start, length) in bytes of the text. A NULL text or one without words scores
    0. Other columns pass through; input columns of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    rest = docs.drop("score", "predicted", "offending")
    places = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                found = Sentences(batch.column("text"))
                logits = found.logits(shared.value)
                score = -np.expm1(-found.harm(logits))
                offending: list[list[dict[str, int]]] = [[] for _ in range(found.n)]
                for s in np.flatnonzero(logits >= 0):
                    offending[found.text[s]].append({"start": int(found.starts[s]), "length": int(found.ends[s] - found.starts[s])})
                new = [pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(offending, places)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "score", "predicted", "offending"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return rest.mapInArrow(scored, f"{fields}, score double, predicted int, offending array<struct<start: bigint, length: bigint>>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, with the sentences behind it."""
    docs = read_table(spark, root, "documents")
    weights = fit_toxicity_model(docs, read_table(spark, root, "labels"))
    columns = ["doc_id", "held_out", "score", "predicted", "offending"]
    return score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), weights).select(columns)
