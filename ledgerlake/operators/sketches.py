"""Bounded-memory summaries: heavy hitters, distinct-count sketches and samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_SUMMARY = StructType([StructField("item", LongType()), StructField("count", LongType(), False)])


def _prune(counts: dict, k: int) -> dict:
    """Misra-Gries reduction: subtract the (k+1)-th largest count from every
    counter and drop those that reach zero, leaving at most k counters."""
    if len(counts) <= k:
        return counts
    cut = np.partition(np.fromiter(counts.values(), dtype=np.int64), -(k + 1))[-(k + 1)]
    return {item: c - cut for item, c in counts.items() if c > cut}


def misra_gries(df: DataFrame, column: str, k: int) -> DataFrame:
    """The items of ``counted_summary`` without the number of all values."""
    return counted_summary(df, column, k).where("item is not null")


def counted_summary(df: DataFrame, column: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``column`` merged into one.

    Each task keeps at most ``k`` counters (plus one Arrow batch being folded
    in), so memory does not grow with the data.  Counts are underestimates by
    at most ``N / (k + 1)`` in total, N being the number of non-null values.
    The partition summaries are merged by a distributed aggregation per item.
    Returns ``(item, count)``; the row without an item holds N, counted in the same pass.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        n = 0
        for pdf in batches:
            vals = pdf[column].dropna()
            n += len(vals)
            for item, c in vals.astype("int64").value_counts().items():
                counts[int(item)] = counts.get(int(item), 0) + int(c)
            counts = _prune(counts, k)
        yield pd.DataFrame({"item": pd.array([None, *counts], "Int64"), "count": [n, *counts.values()]})

    parts = df.select(column).mapInPandas(summarise, _SUMMARY)
    return parts.groupBy("item").agg(F.sum("count").alias("count"))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a table read from files independently with probability ``fraction``.

    The choice hangs on the seed and the row's place in its file, so it is the same
    however Spark splits the files.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return df.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))
