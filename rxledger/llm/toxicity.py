"""Toxicity scores from character n-grams, in the manner of naive-Bayes-weighted linear models.

A text is the set of the character n-grams it contains, hashed into a fixed number
of features. Each feature is scaled by its naive Bayes log-count ratio, that is how
much more often toxic texts hold it than others, and a logistic regression is fitted
on the scaled features (Wang and Manning, "Baselines and Bigrams", ACL 2012). Character
n-grams also catch inflected and disguised forms of the words seen in training.

The model is fitted in one task on the features of at most ``most_toxic`` texts labelled
toxic and three times as many others, drawn at random; scoring is then one pass over the
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import whole_text

MOST_TOXIC = 1500
OTHERS_PER_TOXIC = 3
THRESHOLD = 0.3

FEATURE_BITS = 20
GRAMS = (5, 6)
BLOCK_BYTES = 1_000_000

# Fitting: added to every count; texts of a class that must hold a feature before
# it is used; and the steps, rate and penalty of the logistic regression.
SMOOTHING = 1.0
MIN_TEXTS = 5
STEPS = 300
RATE = 2.0
PENALTY = 3e-4


class Features:
    """Distinct hashed n-grams of a text. One instance keeps its scratch table between texts."""

    def __init__(self):
        self.seen_at = np.zeros(1 << FEATURE_BITS, np.int64)

    def _distinct(self, found: np.ndarray) -> np.ndarray:
        place = np.arange(len(found))
        self.seen_at[found] = place
        return found[self.seen_at[found] == place]

    def of(self, text: str) -> np.ndarray:
        data = b" " + text.lower().encode() + b" "
        kept = []
        for at in range(0, len(data), BLOCK_BYTES):
            block = np.frombuffer(data, np.uint8)[at:at + BLOCK_BYTES + max(GRAMS) - 1].astype(np.uint64)
            for n in GRAMS:
                if len(block) >= n:
                    gram = np.full(len(block) - n + 1, n, np.uint64)
                    for k in range(n):
                        gram = gram * np.uint64(257) + block[k:len(block) - n + 1 + k]
                    gram *= np.uint64(0x9E3779B97F4A7C15)
                    kept.append(self._distinct((gram >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)))
        return self._distinct(np.concatenate(kept)) if kept else np.zeros(0, np.int64)


def fit_weights(found: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """One weight per feature, log-count ratio included, and the intercept, from each text's features."""
    size = 1 << FEATURE_BITS
    count = {y: np.bincount(np.concatenate([f for f, t in zip(found, toxic) if t == y] or [np.zeros(0, np.int64)]),
                            minlength=size) for y in (0, 1)}
    share = {y: (count[y] + SMOOTHING) / ((toxic == y).sum() + SMOOTHING) for y in (0, 1)}
    ratio = np.where(np.maximum(count[0], count[1]) >= MIN_TEXTS, np.log(share[1] / share[0]), 0.0)
    # Each text as its features, all in one array, with the text each belongs to.
    flat = np.concatenate(found) if found else np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(found)), [len(f) for f in found])
    used = np.abs(ratio[flat]) > 0.5
    flat, text = flat[used], text[used]
    names, flat = np.unique(flat, return_inverse=True)
    scale = ratio[names]
    scale = scale / np.sqrt((scale[flat] ** 2).sum() / max(len(found), 1) or 1.0)
    weight, bias = np.zeros(len(names)), 0.0
    for _ in range(STEPS):
        score = np.bincount(text, (weight * scale)[flat], len(found)) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic
        weight -= RATE * (np.bincount(flat, error[text], len(names)) * scale / max(len(found), 1) * 10 + PENALTY * weight)
        bias -= RATE * error.sum() / max(len(found), 1)
    full = np.zeros(size, np.float32)
    full[names] = weight * scale
    return full, float(bias)


def fit(docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC) -> tuple[np.ndarray, float]:
    """A model for ``toxicity_scores`` from labelled documents (``labels``: doc_id, toxic).

    Rows with a null label are ignored. With no usable label every text scores alike.
    """
    def sample(toxic: int, n: int) -> DataFrame:
        return labels.filter(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)

    # At most 4 * most_toxic ids, so this side can always be broadcast.
    chosen = F.broadcast(sample(1, most_toxic).union(sample(0, OTHERS_PER_TOXIC * most_toxic)))
    texts = docs.select("doc_id", whole_text().alias("text")).join(chosen, "doc_id").select("text", F.col("toxic").cast("long"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                found = features.of(text.as_py()).astype("<i4").tobytes()
                yield pa.record_batch([pa.array([found]), pa.array([toxic.as_py()])], ["features", "toxic"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(f.as_py(), "<i4"), y.as_py()) for b in batches for f, y in zip(b.column(0), b.column(1))]
        weights, bias = fit_weights([f for f, _ in rows], np.array([y for _, y in rows], np.int64))
        used = np.flatnonzero(weights)
        yield pa.record_batch([pa.array([x]) for x in (
            used.astype("<i4").tobytes(), weights[used].astype("<f4").tobytes(), bias)], ["used", "weights", "bias"])

    model = texts.mapInArrow(hashed, "features binary, toxic long").repartition(1).mapInArrow(run, "used binary, weights binary, bias double").first()
    full = np.zeros(1 << FEATURE_BITS, np.float32)
    if model is None:
        return full, 0.0
    full[np.frombuffer(model["used"], "<i4")] = np.frombuffer(model["weights"], "<f4")
    return full, model["bias"]


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """(doc_id, score) for every document: the probability that its whole text is toxic.

    Empty and null texts get the score of a text without any known feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, bias), features = shared.value, Features()
        for batch in batches:
            margin = np.array([weights[features.of(t.as_py())].sum(dtype=float) + bias for t in batch.column(1)], float)
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(run, "doc_id long, score double")
