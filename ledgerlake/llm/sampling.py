"""Bounded training samples of labelled texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, values: list, per_label: int) -> list[tuple[bytes, object]]:
    """Up to ``per_label`` texts of each label value, the same ones on every run.

    ``labels`` has ``doc_id`` and ``label``.  Ids are picked first, by the order of a
    hash, so only the texts of the sample travel to the driver.
    """
    ids = labels.where("doc_id is not null").dropDuplicates(["doc_id"])
    picked = reduce(DataFrame.union, [
        ids.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for v in values])
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("text").cast("binary"), "label").toArrow()
    return sorted(((t or b"", v) for t, v in zip(rows[0].to_pylist(), rows[1].to_pylist())), key=lambda x: (str(x[1]), x[0]))


def logistic(rows, labels, steps: int = 200, ridge: float = 1e-3):
    """Weights and intercept of a logistic regression on a dense matrix, by Newton steps."""
    import numpy as np

    x = np.column_stack([rows, np.ones(len(rows))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge * len(x))
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (labels - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], w[-1]


