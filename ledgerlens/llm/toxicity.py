"""Toxic text detection by a small convolutional classifier.

A word's vector is the sum of the vectors its hashed features point to: the
word and its first three to six letters, so inflected forms share most of it.
Filters over one, two and three words slide along the text, each keeps its
highest response, and a logistic unit turns these into a score. One toxic
phrase is enough, however long the text.

The model is trained in numpy on a bounded sample of labelled documents and is
of fixed size (8 MB), so it is sent to every executor. Part of the sample is
set aside to calibrate one decision threshold per language; the language never
enters the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS, DIMS, FILTERS, WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
PREFIXES = (3, 4, 5, 6)
TRAIN_TOXIC, TRAIN_CLEAN = 2000, 4000  # labelled documents that are learned from, at most
TRAIN_CHARS = 20_000  # longer labelled documents aren't learned from; all are scored
PREDICTED_FROM = 0.7  # score from which a text counts as toxic where no language is calibrated
_PAD = max(WIDTHS) - 1
_WORDS = 1 << 18  # scored at once
_words = re.compile(r"\w+").findall


def _features(word: str) -> list[int]:
    return [crc32(word.encode("utf-8", "replace")) % BUCKETS, *(crc32(f"{n}{word[:n]}".encode("utf-8", "replace")) % BUCKETS for n in PREFIXES)]


def _number(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features per distinct word, every text's word numbers with padding after each text, and where texts begin.

    Word 0 is the padding. It is as long as the widest filter, so that only
    its last ``_PAD`` positions reach into the next text; they are left out.
    """
    numbers: dict[str, int] = {"": 0}
    ids = [[numbers.setdefault(word, len(numbers)) for word in words] + [0] * (_PAD + 1) for words in texts]
    features = np.array([_features(word) for word in numbers], np.int64)
    return features, np.fromiter((i for row in ids for i in row), np.int64), np.cumsum([0, *map(len, ids)])


@dataclass
class Classifier:
    """Parameters of the network and the thresholds per language."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]  # by width: (width, DIMS, FILTERS)
    filter_bias: dict[int, np.ndarray]
    output: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def untrained(cls, seed: int = 0) -> Classifier:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.01, (BUCKETS, DIMS)).astype(np.float32),
            {w: rng.normal(0, 0.5, (w, DIMS, FILTERS)).astype(np.float32) for w in WIDTHS},
            {w: np.full(FILTERS, 0.01, np.float32) for w in WIDTHS},
            np.abs(rng.normal(0.5, 0.1, len(WIDTHS) * FILTERS)).astype(np.float32),
            -2.0,
        )

    def _responses(self, vectors: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
        """Response of the filters of one width at every position that has ``width`` words from it on."""
        n = len(ids) - _PAD
        projected = [vectors @ self.filters[width][j] for j in range(width)]
        return sum(p[ids[j : j + n]] for j, p in enumerate(projected)) + self.filter_bias[width]

    def scores(self, texts: list[list[str]]) -> np.ndarray:
        """Score between 0 and 1 of each text, given as its words."""
        owner, pieces, positions = [], [], []
        for i, words in enumerate(texts):
            for lo in range(0, max(len(words), 1), _WORDS):  # a very long text is scored in overlapping pieces
                owner.append(i)
                pieces.append(words[lo : lo + _WORDS + _PAD])
                positions.append(_WORDS if lo + _WORDS < len(words) else len(pieces[-1]) + 1)
        pooled = np.full((len(texts), len(self.output)), -np.inf, np.float32)
        features, ids, starts = _number(pieces)
        vectors = self.embedding[features].sum(1)
        vectors[0] = 0
        ids = np.concatenate([ids, np.zeros(_PAD, np.int64)])
        spans = np.stack([starts[:-1], starts[:-1] + positions], 1).reshape(-1)
        best = [np.maximum.reduceat(self._responses(vectors, ids, w), spans)[::2] for w in WIDTHS]
        np.maximum.at(pooled, owner, np.concatenate(best, axis=1))
        return 1 / (1 + np.exp(-(pooled @ self.output + self.bias).astype(np.float64)))

    def fit(self, texts: list[list[str]], toxic: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.1, seed: int = 0) -> None:
        """Trains on labelled texts by gradient steps scaled per parameter."""
        rng = np.random.default_rng(seed)
        features, ids, starts = _number(texts)
        moments: dict = {}

        def step(name, values: np.ndarray, gradient: np.ndarray, at=slice(None)) -> None:
            moment = moments.setdefault(name, np.full(values.shape, 1e-2, np.float32))
            moment[at] += gradient**2
            values[at] -= rate * gradient / np.sqrt(moment[at])

        bias = np.array([self.bias], np.float32)
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
                words, local = np.unique(np.concatenate([[0], *(ids[starts[i] : starts[i + 1]] for i in chosen)]), return_inverse=True)
                local = np.concatenate([local[1:], np.zeros(_PAD, np.int64)])
                ends = np.cumsum([0, *(starts[i + 1] - starts[i] for i in chosen)])
                vectors = self.embedding[features[words]].sum(1)
                vectors[0] = 0
                peaks, where = [], []
                for w in WIDTHS:
                    responses = self._responses(vectors, local, w)
                    at = np.stack([lo + responses[lo : hi - _PAD].argmax(0) for lo, hi in zip(ends, ends[1:])])
                    where.append(at)
                    peaks.append(responses[at, np.arange(FILTERS)])
                peak = np.concatenate(peaks, axis=1)
                error = (1 / (1 + np.exp(-(peak @ self.output + bias[0]))) - toxic[chosen]).astype(np.float32) / len(chosen)
                back = error[:, None] * self.output
                step("output", self.output, error @ peak)
                step("bias", bias, error.sum(keepdims=True))
                gradient = np.zeros_like(vectors)
                for k, w in enumerate(WIDTHS):
                    own = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(w):
                        word = local[where[k] + j]
                        np.add.at(gradient, word, own[:, :, None] * self.filters[w][j].T)
                        step((w, j), self.filters[w][j], np.einsum("dfe,df->ef", vectors[word], own))
                    step(("bias", w), self.filter_bias[w], own.sum(0))
                moved = np.abs(gradient).any(1)
                moved[0] = False
                rows, inverse = np.unique(features[words[moved]], return_inverse=True)
                summed = np.zeros((len(rows), DIMS), np.float32)
                np.add.at(summed, inverse.reshape(-1), np.repeat(gradient[moved], features.shape[1], axis=0))
                step("embedding", self.embedding, summed, rows)
        self.bias = float(bias[0])

    def calibrate(self, scores: np.ndarray, toxic: np.ndarray, langs: np.ndarray, least: int = 5) -> None:
        """Per language with enough labels of both kinds, the threshold with the best F1, in the middle of its range."""
        for lang in {x for x in langs if x is not None}:
            own, truth = scores[langs == lang], toxic[langs == lang]
            if min(truth.sum(), len(truth) - truth.sum()) < least:
                continue
            grid = np.linspace(0.02, 0.98, 97)
            flagged = own[None, :] >= grid[:, None]
            f1 = 2 * (flagged & (truth > 0)).sum(1) / (flagged.sum(1) + truth.sum())
            self.thresholds[lang] = float(np.median(grid[f1 == f1.max()]))


def tokenise(text: str | None) -> list[str]:
    return _words(text.lower()) if text else []


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learns from labelled documents: at most ``TRAIN_TOXIC`` toxic and ``TRAIN_CLEAN`` clean ones.

    The sample is drawn by a hash of ``doc_id``. Labels that are null or belong
    to no document are ignored; with no usable label every score stays low. A
    fifth of the sample calibrates the thresholds.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picks = [
        labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        for value, n in ((1, TRAIN_TOXIC), (0, TRAIN_CLEAN))
    ]
    sample = F.broadcast(picks[0].union(picks[1]))  # at most TRAIN_TOXIC + TRAIN_CLEAN rows
    rows = (
        docs.select("doc_id", "text", "lang").where(F.length("text") <= TRAIN_CHARS).join(sample, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_TOXIC + TRAIN_CLEAN).toPandas()
    )
    model = Classifier.untrained()
    if not len(rows):
        return model
    texts, toxic, langs = [tokenise(t) for t in rows["text"]], rows["toxic"].to_numpy(np.float32), rows["lang"].to_numpy(object)
    aside = np.arange(len(rows)) % 5 == 4
    model.fit([t for t, out in zip(texts, aside) if not out], toxic[~aside])
    if aside.any():
        model.calibrate(model.scores([t for t, out in zip(texts, aside) if out]), toxic[aside], langs[aside])
    return model


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic``, the decision by the language's threshold.

    Whole texts are scored; null and empty texts get the score of a text without
    words. Languages that are null or weren't calibrated use ``PREDICTED_FROM``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            scores, waiting, words = [], [], 0
            for text in batch:
                waiting.append(tokenise(text))
                words += len(waiting[-1])
                if words > _WORDS:
                    scores.append(shared.value.scores(waiting))
                    waiting, words = [], 0
            if waiting:
                scores.append(shared.value.scores(waiting))
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    threshold = F.lit(PREDICTED_FROM)
    for lang, value in sorted(model.thresholds.items()):
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    return docs.withColumn("toxicity", toxicity("text")).withColumn("is_toxic", F.col("toxicity") >= threshold)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document with a model that never saw the labels of a fixed third of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return score(docs, train(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= PREDICTED_FROM).cast("int").alias("predicted"), "is_toxic"
    )
