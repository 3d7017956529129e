"""Exact similarity join of texts on word shingles, by partitions of the universe.

Two sets of sizes up to ``most`` with a Jaccard similarity of ``percent`` or more differ in
at most d = 2 * most * (100 - percent) / (100 + percent) elements.

*Segments.*  Sizes fall into bands.  In each band every element belongs to one of d + 1
segments by its hash, so similar sets agree on a whole segment at least.  A set is indexed by
the subsets that its segments hold, in its own band and, close to the border, in the next.

*One-deletion neighbourhoods.*  A few larger segments are also indexed without each one of
their elements.  Those tolerate a difference, and each of them lets every set leave out one of
its other subsets.

*Allocation by cost.*  Each set leaves out the subsets that most documents hold, such as
pieces of a passage that many share, and empty ones.  If no tolerant segment brings two similar
sets together, one subset more than either leaves out is common to both.  Costs order subsets
the same way for all sets, so the cheapest common one is left out by neither.

*Links.*  Equal sets form one class.  Each class meets the most central one of every subset
that it shares.  Classes that share a subset and still lie in different groups are many around
texts with thousands of loose copies; these meet each other by their rarest shingles only.
Every link is confirmed on the full sets, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.buffers import blocks, mixed
from ledgerlake.llm.shingles import across_groups, confirmed, distinct_sets, shingle_hashes, shingle_sets
from ledgerlake.llm.storage import stored
from ledgerlake.operators.components import connected_components

WORDS, PERCENT = 4, 85
WIDTH = 1.4  # largest set of a band against the largest of the one before
TOLERANT = 32  # one in so many segments has its one-deletion neighbourhood indexed
LARGER = 3  # such a segment's share of the elements against others


def _bands(percent: int, largest: int) -> np.ndarray:
    """The largest set size of each band, up to ``largest``; sets of the first differ in nothing."""
    tops = [(100 + percent - 1) // (2 * (100 - percent))] if percent < 100 else [largest]
    while tops[-1] < largest:
        tops.append(int(tops[-1] * max(WIDTH, 100 / percent)) + 1)
    return np.array(tops)


def subset_keys(sets: list[np.ndarray], percent: int) -> dict[str, np.ndarray]:
    """Hashes of the sets' subsets: ``key``, ``owner`` (number of the set), ``band`` and
    ``spare``, how many of its keys in that band the set can leave out.  Keys of tolerant
    segments can't be left out: their ``spare`` is 0."""
    sizes = np.array([len(s) for s in sets], np.int64)
    tops = _bands(percent, int(sizes.max(initial=0)) * 100 // percent + 1)
    own, reach = np.searchsorted(tops, sizes), np.searchsorted(tops, sizes * 100 // percent)
    found = [(np.zeros(0, np.int64),) * 4]
    for shift in (0, 1):
        some = np.flatnonzero((sizes > 0) & (own + shift <= reach) & (own + shift > 0))
        if not len(some):
            continue
        band = own[some] + shift
        segments = 2 * tops[band] * (100 - percent) // (100 + percent) + 1
        tolerant = -(-segments // TOLERANT)
        shares = segments + (LARGER - 1) * tolerant
        begin = np.concatenate(([0], np.cumsum(segments)))
        values = np.concatenate([sets[i] for i in some])
        owner = np.repeat(np.arange(len(some)), sizes[some])
        share = (mixed(values + np.uint64(1)) % shares.astype(np.uint64)[owner]).astype(np.int64)
        edge = (LARGER * tolerant)[owner]
        slot = begin[owner] + np.where(share < edge, share // LARGER, share - edge + tolerant[owner])
        values = mixed(values + np.uint64(2))
        sums = np.zeros(begin[-1], np.uint64)
        np.add.at(sums, slot, values)
        holder = np.repeat(np.arange(len(some)), segments)
        number = np.arange(begin[-1]) - begin[holder]
        name = mixed(band[holder].astype(np.uint64) << np.uint64(40) | number.astype(np.uint64))
        close = np.flatnonzero(share < edge)
        without = mixed(sums[slot[close]] - values[close] + name[slot[close]])
        spare = np.where(number < tolerant[holder], 0, tolerant[holder])
        for keys, who, left in ((mixed(sums + name), holder, spare), (without, owner[close], np.zeros(len(close), np.int64))):
            found.append((keys.view(np.int64), some[who], band[who], left))
    return dict(zip(("key", "owner", "band", "spare"), map(np.concatenate, zip(*found))))


def _classes(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in blocks(batches):
            sets = list(distinct_sets(*shingle_hashes(data, at, words)))
            classes = [int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array(classes, pa.int64())], ["row", "doc_id", "n_shingles", "class"])

    return run


def _subsets(words: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in blocks(batches):
            found = subset_keys(list(distinct_sets(*shingle_hashes(data, at, words))), percent)
            classes = rows.column("class").take(pa.array(found["owner"]))
            yield pa.RecordBatch.from_arrays([pa.array(found["key"]), classes, *(pa.array(found[c].astype(np.int32)) for c in ("band", "spare"))],
                                             ["key", "class", "band", "spare"])

    return run


def _meetings(subsets: DataFrame) -> DataFrame:
    """Subsets that classes share after each has left out the costliest it can spare:
    ``key``, ``class`` and ``cost`` (how many classes hold it)."""
    # A class has few rows of one key among many, so no key outweighs the others.
    shared = stored(subsets.withColumn("cost", F.count("*").over(Window.partitionBy("key"))).where("cost > 1"), "shared-subsets")
    ordered = shared.where("spare > 0").groupBy("class", "band", "spare").agg(F.array_sort(F.collect_list(F.struct("cost", "key"))).alias("all"))
    kept = ordered.select("class", F.explode(F.expr("slice(all, 1, greatest(size(all) - spare, 0))")).alias("x")).select("x.key", "class", "x.cost")
    return kept.union(shared.where("spare = 0").select("key", "class", "cost")).distinct()


def similar_text_groups(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Group documents whose sets of word shingles are linked by a similarity of ``percent``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A-Z count as lower case
    and words are split at ASCII white space; a text with fewer than ``words`` words is one
    shingle.  Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest doc_id that links reach, its own included).  Null texts and those
    without words have no shingles and are linked with nothing.  Repeated rows and repeated
    doc_ids are separate rows; a row without doc_id takes the id of its group, if that has one.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    members = stored(texts.mapInArrow(_classes(words), "row long, doc_id long, n_shingles long, class long"), "classes-of-texts")
    classes = stored(members.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("least_id"), F.min("row").alias("row"), F.first("n_shingles").alias("size")), "classes")
    once = texts.select("row", "text").dropDuplicates(["row"]).join(classes.select("row", "class"), "row")
    met = _meetings(once.select("class", "text").mapInArrow(_subsets(words, percent), "key long, class long, band int, spare int"))
    # The most central class of a key is the one whose subsets most others hold.
    central = met.groupBy("class").agg(F.sum("cost").alias("central")).join(classes.select("class", "size"), "class")
    meetings = stored(met.join(central, "class").select("key", "class", "size", "central"), "meetings")
    hubs = meetings.groupBy("key").agg(F.max_by(F.struct("class", "size"), F.struct("central", "class")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = meetings.join(hubs.select("key", "hub"), "key").where(
        f"class != hub.class and 100 * least(size, hub.size) >= {percent} * greatest(size, hub.size)")
    pairs = met.select(F.least("class", "hub.class").alias("a"), F.greatest("class", "hub.class").alias("b")).distinct()

    needed = meetings.select("class").distinct().join(classes, "class").select("class", "row")
    sets = stored(shingle_sets(texts.join(needed, "row").select("class", "text"), words), "sets")
    links = stored(confirmed(pairs, sets, percent), "links")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "class")

    # Classes that share a subset and still lie in different groups may be linked all the same.
    placed = meetings.select("key", "class").join(groups, "class", "left").select("key", "class", F.coalesce("component", "class").alias("group"))
    split = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key")
    loose = placed.join(split, "key").select("class", "group").distinct()
    late = stored(confirmed(across_groups(loose, sets, percent), sets, percent), "late-links")
    if not late.isEmpty():
        groups = connected_components(links.union(late), "a", "b").withColumnRenamed("node", "class")

    joined = classes.join(groups, "class", "left").select("class", "least_id", F.coalesce("component", "class").alias("group"))
    named = joined.join(joined.groupBy("group").agg(F.min("least_id").alias("component_id")), "group").select("class", "component_id")
    return members.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
