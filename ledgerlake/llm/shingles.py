"""Word shingles of many texts at once, and exact comparison of their sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.buffers import SpanHashes, blocks, mixed, word_spans
from ledgerlake.llm.storage import stored

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of ``size`` words of texts laid end to end, repeats
    included, and where each text's begin.  A-Z count as lower case; a text with fewer
    words is one shingle."""
    data = _LOWER[data]
    starts, stops, first = word_spans(data, at)
    words = SpanHashes(data).of(starts, stops)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the text's end
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    sums = np.minimum(left, size).astype(np.uint64)
    for j in range(size):
        sums += np.where(left > j, padded[j : j + len(words)] * _WEIGHTS[j], np.uint64(0))
    whole = left >= size
    whole[first[:-1][counts > 0]] = True
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mixed(sums[whole]), np.concatenate(([0], np.cumsum(shingles)))


def distinct_sets(hashes: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct hashes in order."""
    for a, b in zip(at, at[1:]):
        one = np.sort(hashes[a:b])
        yield one[np.concatenate(([True], one[1:] != one[:-1]))] if len(one) else one


def shingle_sets(texts: DataFrame, size: int) -> DataFrame:
    """The set of ``shingles`` of every ``class``, from any of its texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in blocks(batches):
            found = list(distinct_sets(*shingle_hashes(data, at, size)))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays([rows.column("class"), shingles], ["class", "shingles"])

    return texts.mapInArrow(run, "class long, shingles array<long>").dropDuplicates(["class"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes ``(a, b)`` whose full sets are similar enough."""
    one, other = (sets.select(F.col("class").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(one, "a").join(other, "b").where(
        100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def across_groups(loose: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes ``(a, b)`` in different groups that may be similar enough.

    ``loose`` holds ``class`` and ``group``.  Each set is put in order of its shingles'
    frequency.  The first shingle that two sets share leaves them no more in common than
    what follows it in either, so only shingles with enough behind them bring sets together.
    Shingles of one set alone never count as followers.  In each shingle's meeting the
    largest group meets the others only, which keeps a giant group's own pairs out.
    """
    shingles = sets.join(loose, "class").select(
        "class", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = shingles.join(common, "shingle").groupBy("class", "group", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    early = F.expr(f"slice(common, 1, greatest(0, size(common) - int(({percent} * size + 99) div 100) + 1))")
    keys = stored(ordered.select("class", "group", "size", F.size("common").alias("of"), F.posexplode(early)).selectExpr(
        "class", "group", "size", "of - pos as left", "col.shingle as shingle"), "rare-shingles")
    largest = keys.groupBy("shingle", "group").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max_by("group", "n").alias("largest"), F.count("*").alias("groups")).where("groups > 1").select("shingle", "largest")
    one, other = (keys.join(largest, "shingle").select(
        "shingle", "largest", *(F.col(c).alias(f"{x}_{c}") for c in ("class", "group", "size", "left"))) for x in "ab")
    return one.where("a_group != largest").join(other.drop("largest"), "shingle").where(
        f"a_group != b_group and {100 + percent} * least(a_left, b_left) >= {percent} * (a_size + b_size)").select(
        F.least("a_class", "b_class").alias("a"), F.greatest("a_class", "b_class").alias("b")).distinct()
