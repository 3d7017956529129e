"""Toxicity from character n-grams weighted by naive Bayes.

Each n-gram's presence is scaled by its log-count ratio: how much more often toxic
texts hold it than others, smoothed.  A linear classifier on the scaled features gives
the score.  N-grams are hashed byte sequences with A-Z lower-cased; those that say
little either way are left out, which keeps the weights sparse.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.buffers import SpanHashes, blocks
from ledgerlake.llm.sampling import labelled_sample
from ledgerlake.llm.shipping import shared

SIZES = (4, 6)
BITS = 20
SAMPLE = 3000  # labelled texts of each class
TELLING = 1.5  # least absolute log-count ratio of a feature

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _features(data: np.ndarray, at: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram) pairs; with ``wanted``, only of n-grams marked there."""
    hashes, found = SpanHashes(_LOWER[data]), []
    for k, size in enumerate(SIZES):
        gram = (hashes.grams(size) >> np.uint64(64 - BITS)).astype(np.int64)
        start = np.arange(len(gram)) if wanted is None else np.flatnonzero(wanted[gram])
        text = np.searchsorted(at, start, "right") - 1
        inside = start + size <= at[text + 1]
        found.append((text[inside] << BITS) | gram[start[inside]])
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & (1 << BITS) - 1


class ToxicityModel:
    def __init__(self, weights: np.ndarray, intercept: float) -> None:
        self.weights, self.intercept = weights, intercept

    def score(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        text, gram = _features(data, at, self.weights != 0)
        total = np.bincount(text, self.weights[gram], len(at) - 1) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, steps: int = 300) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 1 for toxic and 0 for others), on at
    most ``sample`` texts of each class.  Unless there are labels of both, every text gets
    the smoothed share of toxic labels as its score."""
    texts = labelled_sample(docs, labels, [0, 1], sample)
    label = np.array([v for _, v in texts], float)
    if len(set(label)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log((label.sum() + 1) / ((1 - label).sum() + 1))))
    batch = pa.RecordBatch.from_arrays([pa.array([t for t, _ in texts], pa.large_binary())], ["text"])
    counts, done = np.zeros((2, 1 << BITS)), 0
    for rows, data, at in blocks([batch]):
        text, gram = _features(data, at)
        for v in (0, 1):
            counts[v] += np.bincount(gram, label[text + done] == v, 1 << BITS)
        done += len(rows)
    other, toxic = counts
    ratio = np.log((toxic + 1) / (label.sum() + 2)) - np.log((other + 1) / ((1 - label).sum() + 2))
    ratio[(np.abs(ratio) < TELLING) | (toxic + other < 3)] = 0
    done, owners, grams = 0, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for rows, data, at in blocks([batch]):  # again, to hold the telling n-grams alone
        text, gram = _features(data, at, ratio != 0)
        owners.append(text + done)
        grams.append(gram)
        done += len(rows)
    owner, gram = np.concatenate(owners), np.concatenate(grams)
    kinds, gram = np.unique(gram, return_inverse=True)
    scale, w, bias = ratio[kinds], np.zeros(len(kinds)), 0.0
    speed = 1 / max(1.0, (np.bincount(owner, scale[gram] ** 2, len(label))).max())
    for _ in range(steps):  # gradient steps on the logistic loss with a small ridge
        total = np.bincount(owner, (w * scale)[gram], len(label)) + bias
        error = label - 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        w += speed * 4 * (np.bincount(gram, error[owner], len(kinds)) * scale - 1e-3 * w)
        bias += error.mean()
    weights = np.zeros(1 << BITS, np.float32)
    weights[kinds] = w * scale
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for more toxic) of every row's whole
    text.  Null texts count as empty and get the intercept's score."""
    learnt = shared(docs.sparkSession, model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(learnt().score(data, at), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
