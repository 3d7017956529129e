"""Near-duplicate documents: SuperMinHash signatures, banding, exact
verification and union of the links into groups.

A document's set is its distinct shingles of five words (lower-cased A-Z, split
at ASCII white space); shorter texts are one shingle.  Two documents are linked
when their sets' Jaccard similarity reaches the threshold.

*Signatures.*  An element visits every slot of the signature once, in its own
pseudo-random order, and leaves rank + fraction there; a slot keeps the least.
The ranks of one element are correlated (each occurs once), which lowers the
variance, and a text is finished as soon as no slot can fall any more: after one
or two ranks for long texts.  Orders are affine permutations of a prime number of
slots, so they need no memory.

*Links.*  Equal sets form one class, which copies join without any pair.  Classes
that share a band meet in a bucket; each is compared with the bucket's first and
last class only.  Classes still in different groups after that are compared
pairwise by one bit of each of 256 slots; pairs whose bits differ too often to be
similar go no further.  Every link is confirmed on the full sets.  A pair right at the
threshold is missed with a probability below 2e-6 at 85 per cent and 3e-4 at 80.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.buffers import blocks, mixed
from ledgerlake.llm.shingles import across_groups, confirmed, distinct_sets, shingle_hashes, shingle_sets
from ledgerlake.llm.storage import stored
from ledgerlake.operators.components import connected_components

WORDS = 5
BANDS, ROWS = 36, 7
SLOTS = 257  # a prime, at least BANDS * ROWS

_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def signatures(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One SuperMinHash signature of ``SLOTS`` values per text."""
    texts = len(at) - 1
    sig = np.full(texts * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    rows = sig.reshape(texts, SLOTS)
    owner = np.repeat(np.arange(texts), np.diff(at))
    slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
    stride = (hashes >> np.uint64(24)).astype(np.int64) % (SLOTS - 1) + 1
    live = np.flatnonzero(np.diff(at))
    for rank in range(SLOTS):
        fraction = mixed(hashes + np.uint64(rank * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) >> np.uint64(16)
        np.minimum.at(sig, owner * SLOTS + slot, fraction | np.uint64(rank << 48))
        live = live[(rows[live].max(axis=1) >> np.uint64(48)) > rank]
        if not len(live):
            break
        going = np.zeros(texts, bool)
        going[live] = True
        going = going[owner]
        hashes, owner, slot, stride = hashes[going], owner[going], slot[going], stride[going]
        slot = (slot + stride) % SLOTS
    return rows


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, at in blocks(batches):
        hashes, at = shingle_hashes(data, at, WORDS)
        slots = signatures(hashes, at)
        sig = slots[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
        bands = mixed((sig * _WEIGHTS[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        sizes, classes = [], []
        for one in distinct_sets(hashes, at):
            sizes.append(len(one))
            digest = blake2b(one.tobytes(), digest_size=8).digest()
            classes.append(int.from_bytes(digest, "little", signed=True) if len(one) else None)
        yield pa.RecordBatch.from_arrays([
            rows.column("row"), rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
            pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
        ], ["row", "doc_id", "n_shingles", "class", "bands"])


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id of its group), ``kept`` (whether it is that
    document), ``row`` (a hash of doc_id and text) and ``group`` (a key of its group, null
    for a text without words).  Documents are linked from a
    similarity of ``percent`` per cent on.  Texts that are null or without words are
    linked with nothing.  Repeated rows and repeated doc_ids are separate rows; a
    row without doc_id keeps a null doc_id and is kept when its group has no id.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    sketches = stored(texts.mapInArrow(
        _sketch, "row long, doc_id long, n_shingles long, class long, bands array<long>"), "sketches")
    classes = stored(sketches.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("least_id"), F.min("row").alias("row")), "classes")

    members = sketches.where("class is not null").select("class", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    crowded = stored(members.join(buckets, "bucket").distinct(), "buckets")
    spokes = crowded.select(F.col("class").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    pairs = spokes.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()

    needed = crowded.select("class").distinct().join(classes, "class").select("class", "row")
    sets = stored(shingle_sets(texts.join(needed, "row").select("class", "text"), WORDS), "sets")
    links = stored(confirmed(pairs, sets, percent), "links")
    groups = connected_components(links, "a", "b")

    # Classes of one bucket that are still in different groups may be linked all the same.
    placed = crowded.where("class not in (low, high)").join(
        groups.withColumnRenamed("node", "class"), "class", "left").select(
        "bucket", "class", F.coalesce("component", "class").alias("group"))
    split = placed.groupBy("bucket").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g != h")
    loose = placed.join(split, "bucket").select("class", "group").distinct()
    rest = across_groups(loose, sets, percent)
    late = stored(confirmed(rest, sets, percent), "late-links")
    if not late.isEmpty():
        groups = connected_components(links.union(late), "a", "b")

    placed = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "least_id", F.coalesce("component", "class").alias("group"))
    named = placed.join(placed.groupBy("group").agg(F.min("least_id").alias("component_id")), "group")
    return sketches.join(named.select("class", "group", "component_id"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"), "row", "group")


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the
    smallest doc_id, or any where the group has no ids.  Each text without words is a
    group of its own.  Of rows that repeat both doc_id and text, one stays."""
    alone = F.when(F.col("group").isNull(), F.col("row"))
    kept = near_duplicate_groups(docs, percent).where("kept").groupBy("group", alone).agg(F.min("row").alias("_row"))
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    return keyed.join(kept.select("_row"), "_row").dropDuplicates(["_row"]).drop("_row")
