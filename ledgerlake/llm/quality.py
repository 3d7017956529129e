"""Text quality from compressed sizes.

One zstandard dictionary is built from good and one from bad labelled texts.  A text
that resembles the good ones compresses better with their dictionary, so the
difference of the two compressed sizes, divided by the text's length, tells them
apart.  A second feature is the plain compression ratio, which is extreme in texts
that repeat themselves.  A logistic regression on texts outside the dictionaries turns
both into a calibrated score.  Texts are compressed in blocks, so that the dictionary
counts in long ones too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ledgerlake.llm.sampling import labelled_sample, logistic

BLOCK = 2048
SAMPLE = 2000  # labelled texts of each class, half for the dictionary, half for the score
DICTIONARY_BYTES = 64 << 10
TRAINABLE = 10  # dictionaries' worth of text that training one takes


class QualityModel:
    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray, intercept: float) -> None:
        self.good, self.bad, self.weights, self.intercept = good, bad, weights, intercept

    def features(self, texts: Iterable[bytes]) -> np.ndarray:
        """Size difference and compression ratio of each text; zeros for an empty one."""
        good, bad = (zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                              write_dict_id=False) for d in (self.good, self.bad))
        found = []
        for text in texts:
            blocks = [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]
            one, two = (sum(len(c.compress(b)) for b in blocks) for c in (good, bad))
            found.append(((two - one) / max(len(text), 1), min(one, two) / max(len(text), 1)))
        x = np.array(found).reshape(-1, 2)
        return np.column_stack([x, x[:, 1] ** 2])

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights + self.intercept, -30, 30)))


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts' own end where they are too few to train on."""
    if sum(map(len, texts)) < TRAINABLE * DICTIONARY_BYTES:
        return b"\n".join(texts)[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(DICTIONARY_BYTES, [t[i : i + BLOCK] for t in texts for i in range(0, len(t), BLOCK)]).as_bytes()


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 1 for good and 0 for bad), on at most
    ``sample`` texts of each class.  Unless each class has two texts, every text gets the
    smoothed share of good labels as its score."""
    found = labelled_sample(docs, labels, [0, 1], sample)
    texts = {v: [t for t, label in found if label == v and t] for v in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return QualityModel(b"", b"", np.zeros(3), float(np.log((len(texts[1]) + 1) / (len(texts[0]) + 1))))
    model = QualityModel(_dictionary(texts[1][::2]), _dictionary(texts[0][::2]), np.zeros(3), 0.0)
    rest = [(t, v) for v in (0, 1) for t in texts[v][1::2]]
    model.weights, model.intercept = logistic(model.features(t for t, _ in rest), np.array([v for _, v in rest]), ridge=1e-6)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of every row's whole
    text.  Null texts count as empty; an empty text gets the score of neutral features."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pc.fill_null(b.column("text").cast(pa.large_binary()), b"")
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(model.score(t.as_py() for t in texts), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
