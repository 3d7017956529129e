"""Remove long passages that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts anywhere
else, in the same text or another.  Matches never cross texts, may overlap, and
are judged on the input.

*Routing.*  Of the 32-byte grams in every ``length``-byte window the one with the
least hash is the window's anchor, so equal windows have equal anchors wherever
they stand.  Consecutive windows with one anchor form a chunk.  An anchor that
occurs once settles its chunk; chunks with equal content settle each other by a
count.  Only the edges of repeated passages are left: different chunks around one
anchor.

*Run-length index.*  Those chunks are gathered by anchor into bundles of bounded
size.  Each bundle gets a run-compressed Burrows-Wheeler transform with the suffix
sampled at both ends of every run.  Match lengths are measured at these samples
alone; everywhere else a suffix matches its neighbour for one byte less than the
suffix before it, so one pass over the text gives all matching statistics.

An anchor with more different chunks than a bundle takes (a very common passage
with different surroundings) is settled by counting its windows' hashes instead,
which needs no group at all and gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.buffers import SpanHashes, blocks
from ledgerlake.llm.storage import stored

GRAM = 32
BUNDLE_BYTES = 1 << 20
COMMON = 2000  # different chunks of one anchor, from which on windows are counted


def _chunks(length: int):
    windows = length - GRAM + 1  # grams in a window
    low = np.uint64((1 << windows.bit_length()) - 1)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in blocks(batches):
            if len(data) < length:
                continue
            hashes = SpanHashes(data)
            grams = hashes.grams(GRAM) & ~low
            least, width = grams, 1  # the low bits say how far from the window's start the gram is
            while 2 * width <= windows:
                least = np.minimum(least[:-width], least[width:] + np.uint64(width))
                width *= 2
            if rest := windows - width:
                least = np.minimum(least[:-rest], least[rest:] + np.uint64(rest))
            anchor = np.arange(len(least)) + (least & low).astype(np.int64)
            crossing = np.zeros(len(data) + 1, np.int32)
            np.add.at(crossing, np.maximum(at[1:] - length + 1, 0), 1)
            np.add.at(crossing, at[1:], -1)
            inside = np.cumsum(crossing)[: len(least)] == 0
            moved = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | ~inside[:-1], [True]))
            moved[1:-1] |= ~inside[1:]
            first, last = np.flatnonzero(inside & moved[:-1]), np.flatnonzero(inside & moved[1:])
            text = np.searchsorted(at, first, "right") - 1
            yield pa.RecordBatch.from_arrays([
                rows.column("row").take(pa.array(text)), pa.array((first - at[text]).astype(np.int32)),
                pa.array((last + 1 - at[text]).astype(np.int32)), pa.array(grams[anchor[first]].view(np.int64)),
                pa.array(hashes.of(first, last + length).view(np.int64)),
            ], ["row", "start", "stop", "anchor", "content"])

    return cut


def _suffix_order(data: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling from their first seven bytes on."""
    n, span = len(data), 7
    wide = np.concatenate((data.astype(np.int64) + 1, np.zeros(span, np.int64)))
    key = np.zeros(n, np.int64)
    for i in range(span):
        key = key * 257 + wide[i : i + n]
    order, slots, rank = np.arange(n), np.arange(n), np.zeros(n + 1, np.int64)
    while len(slots):  # places in the order that equal prefixes still share
        by = np.argsort(key)
        key, suffixes = key[by], order[slots][by]
        order[slots] = suffixes
        new = np.concatenate(([True], key[1:] != key[:-1], [True]))
        rank[suffixes] = slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(slots)), 0))] + 1
        tied = ~(new[:-1] & new[1:])
        slots, suffixes = slots[tied], suffixes[tied]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + span, n)]
        span = 2 * span if len(key) else span
    return order


def match_lengths(data: np.ndarray, most: int) -> np.ndarray:
    """For every position, the longest match of the text from there with the text
    from any other position.  Lengths are right up to ``most``."""
    order = _suffix_order(data)
    transform = np.where(order > 0, data[order - 1], 256)
    last = np.concatenate((np.flatnonzero(transform[1:] != transform[:-1]), [len(data) - 1]))  # of each run
    first = np.concatenate(([0], last[:-1] + 1))
    hashes, place, best = SpanHashes(data), np.arange(len(data)), np.zeros(len(data), np.int64)
    for at, other in ((first, first - 1), (last, last + 1)):
        paired = (other >= 0) & (other < len(data))
        one, two = order[at], order[np.clip(other, 0, len(data) - 1)]
        length, reach = np.zeros(len(at), np.int64), 1 << most.bit_length()
        while reach:
            longer = np.flatnonzero(paired & (np.maximum(one, two) + length + reach <= len(data)))
            a, b = (one + length)[longer], (two + length)[longer]
            longer = longer[hashes.of(a, a + reach) == hashes.of(b, b + reach)]
            length[longer] += reach
            reach >>= 1
        sampled, known = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        sampled[one], known[one] = one, length
        source = np.maximum.accumulate(sampled)
        best = np.maximum(best, known[source] - (place - source))
    return best


def _spans(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true values begin and end."""
    edges = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _bundle(length: int):
    def repeated(chunks: pd.DataFrame) -> pd.DataFrame:
        pieces = chunks["piece"].tolist()
        data = np.frombuffer(b"\xff".join(pieces), np.uint8)  # a byte that no UTF-8 text holds
        sizes = np.array([len(x) for x in pieces])
        at = np.concatenate(([0], np.cumsum(sizes + 1)))
        hit = match_lengths(data, 2 * int(sizes.max()) + 2) >= length
        owner = np.repeat(np.arange(len(pieces)), sizes + 1)[:-1]
        hit &= (np.arange(len(data)) + length <= (at[1:] - 1)[owner]) & (chunks["copies"].to_numpy() == 1)[owner]
        a, b = _spans(hit)
        shift = chunks["start"].to_numpy()[owner[a]] - at[owner[a]]
        return pd.DataFrame({"row": chunks["row"].to_numpy()[owner[a]], "start": a + shift, "stop": b - 1 + length + shift})

    return repeated


def _windows(length: int):
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in blocks(batches, "piece"):
            counts = np.diff(at) - length + 1
            owner = np.repeat(np.arange(len(counts)), counts)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = at[owner] + offset
            take = rows.take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([
                pa.array(SpanHashes(data).of(start, start + length).view(np.int64)), take.column("row"),
                pa.array((take.column("start").to_numpy() + offset).astype(np.int32)), take.column("copies"),
            ], ["window", "row", "start", "copies"])

    return split


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, at in blocks(batches):
        sizes = np.diff(at)
        covered = np.zeros(len(data) + 1, np.int32)
        spans = rows.column("spans")
        if len(flat := spans.flatten()):
            begin = np.repeat(at[:-1], [len(x) if x.is_valid else 0 for x in spans])
            np.add.at(covered, begin + flat.field("start").to_numpy(), 1)
            np.add.at(covered, begin + flat.field("stop").to_numpy(), -1)
        gone = np.cumsum(covered)[:-1] > 0
        total = np.concatenate(([0], np.cumsum(gone)))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[at[:-1][sizes > 0]] = gone[at[:-1][sizes > 0]]  # a run ends with its text
        runs = np.concatenate(([0], np.cumsum(opens)))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(at, at[1:])]
        yield pa.RecordBatch.from_arrays([
            rows.column("row"), rows.column("others"), pa.array(sizes), pa.array(total[at[1:]] - total[at[:-1]]),
            pa.array(runs[at[1:]] - runs[at[:-1]]), pa.array(kept, pa.binary()),
        ], ["row", "others", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 200, common: int = COMMON, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every passage of at least ``length`` bytes that occurs more than once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, but for those
    named in ``carry``.  Returns one row per input row: ``doc_id``, these, ``n_bytes`` (of the whole text), ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept`` (the remaining bytes) and ``row`` (a
    hash of doc_id and text).  A null text counts as empty.  Repeated rows count as
    occurrences like any others.  ``common`` sets when an anchor's windows are counted
    rather than indexed; the result doesn't depend on it.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("doc_id", *carry).alias("others"), "text")
    chunks = stored(texts.select("row", "text").mapInArrow(
        _chunks(length), "row long, start int, stop int, anchor long, content long"), "chunks")
    again = chunks.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stored(chunks.join(again, "anchor"), "shared-chunks")

    kinds = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "stop")).alias("at"))
    whole = shared.join(kinds.where("copies > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "row", "start", (F.col("stop") + length - 1).alias("stop"))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = kinds.join(mixed, "anchor").select("anchor", "copies", "kinds", "at.*")
    pieces = stored(edges.join(texts.select("row", "text"), "row").select(
        "anchor", "copies", "kinds", "row", "start",
        F.expr(f"substring(cast(text as binary), start + 1, stop - start + {length - 1})").alias("piece")), "pieces")

    size = pieces.where(F.col("kinds") <= common).agg(F.sum(F.length("piece"))).first()[0] or 0
    indexed = pieces.where(F.col("kinds") <= common).groupBy(
        F.expr(f"pmod(xxhash64(anchor), {size // BUNDLE_BYTES + 1})").alias("bundle")).applyInPandas(
        _bundle(length), "row long, start int, stop int")
    windows = pieces.where(F.col("kinds") > common).select("row", "start", "copies", "piece").mapInArrow(
        _windows(length), "window long, row long, start int, copies long")
    seen = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    counted = windows.where("copies = 1").join(seen, "window").select("row", "start", (F.col("start") + length).alias("stop"))

    spans = whole.union(indexed).union(counted).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    others = texts.schema["others"].dataType.simpleString()
    return texts.join(spans, "row", "left").mapInArrow(
        _without, f"row long, others {others}, n_bytes long, n_removed long, n_spans long, kept binary").select(
        "others.*", "n_bytes", "n_removed", "n_spans", "kept", "row")


def with_passages_removed(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` counted anew.
    No row is dropped; a character that a cut halves becomes a replacement character."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    found = remove_repeated_passages(docs, length, carry=others)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.withColumns({"text": text, "n_chars": F.char_length(text).cast("long")}).select(*docs.columns)
