"""Periodic runs of words: stretches that repeat one period over and over.

A run is a stretch of consecutive words in which words one period apart are equal, which
no neighbouring word extends, and which holds its smallest period twice at least.

*Dictionary of basic factors.*  Stretches of 1, 2, 4, ... words are named by doubling, so
that equal ones have equal names; those that occur once in their text are dropped, which
soon leaves little to name.  A run of period q repeats a factor of ``size`` words, size < q
<= 2 * size, at distance q.  Near occurrences of one factor form arithmetic progressions,
and only these distances can be q: from an occurrence to the first one of a later
progression, and between the last ones of two progressions.  So a text of n words has
O(n log n) proposals however periodic it is.  Each proposed period is extended to both sides
by the names, longest first, and runs found more than once are merged under their smallest
period.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.buffers import SpanHashes, blocks, mixed, word_spans

FIRST = 4  # words of the shortest factor that proposes periods: all up to twice that
RUNS = "array<struct<start:long,length:long,period:long>>"


def _proposals(at: np.ndarray, name: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that the occurrences ``at`` of factors propose.

    Occurrences are sorted by name, then place.  Those of one name that follow each other
    at its least distance form a progression, if they overlap.
    """
    low, high = 0 if size == FIRST else size, 2 * size
    same = name[1:] == name[:-1]
    gap = np.where(same, at[1:] - at[:-1], np.iinfo(np.int64).max)
    firsts = np.flatnonzero(np.concatenate(([True], ~same)))
    least = np.minimum.reduceat(np.append(gap, np.iinfo(np.int64).max), firsts)
    least = np.repeat(least, np.diff(np.append(firsts, len(at))))[:-1]
    linked = (gap == least) & (gap <= size)
    head = np.flatnonzero(np.concatenate(([True], ~linked)))
    last = np.append(head[1:], len(at)) - 1
    chain = np.cumsum(np.concatenate(([True], ~linked))) - 1
    long = last > head
    places, periods = [at[head[long]]], [gap[head[long]]]
    for source, target, own in ((np.arange(len(at)), head, chain), (last, last, np.arange(len(head)))):
        later = own + 1
        while len(source):
            inside = later < len(head)
            source, later = source[inside], later[inside]
            near = (name[source] == name[head[later]]) & (at[head[later]] - at[source] <= high)
            source, later = source[near], later[near]
            places.append(at[source])
            periods.append(at[target[later]] - at[source])
            later = later + 1
    place, period = np.concatenate(places), np.concatenate(periods)
    wanted = (period > low) & (period <= high)
    return place[wanted], period[wanted]


def runs(words: np.ndarray, first: np.ndarray, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``least`` words (and two
    periods), sorted by start, then period.

    ``words`` holds the hashes of the words of many texts, ``first`` where each text begins
    and the end of the last one.  Runs never cross texts.
    """
    n = len(words)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    at, key, size = np.arange(n), mixed(words + mixed(text.astype(np.uint64))), 1
    names: list[np.ndarray] = []
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        new = np.concatenate(([True], key[1:] != key[:-1], [True]))
        again = ~(new[:-1] & new[1:])
        at, ids = at[again], np.cumsum(new[:-1])[again]
        if not len(at):
            break
        name = np.zeros(n + 1, np.int32)  # 0: occurs once in its text, or reaches beyond it
        name[at] = ids
        names.append(name)
        if size >= FIRST:
            place, period = _proposals(at, ids, size)
            both = np.unique(period << 40 | place)
            place = both & (1 << 40) - 1
            follows = np.zeros(len(both), bool)
            follows[1:] = (both[1:] == both[:-1] + 1) & (text[place[1:]] == text[place[:-1]])
            places.append(place[~follows])  # neighbours with one period lie in one run
            periods.append(both[~follows] >> 40)
        at = np.sort(at)
        at = at[at + 2 * size <= end[at]]
        at = at[name[at + size] > 0]
        key = name[at].astype(np.int64) << 32 | name[at + size]
        size *= 2
    start, period = np.concatenate(places), np.concatenate(periods)
    stop = start + period
    left, right = start.copy(), stop.copy()  # one period apart: the one goes left, the other right
    for k in reversed(range(len(names))):
        name, size = names[k], 1 << k
        a, b = right - period, right
        more = (b + size <= n) & (name[a] > 0) & (name[a] == name[np.minimum(b, n)])
        right = right + more * size
        a = np.maximum(left - size, 0)
        more = (left >= size) & (name[a] > 0) & (name[a] == name[np.minimum(a + period, n)])
        left = left - more * size
    long = right - left >= np.maximum(least, 2 * period)
    left, right, period = left[long], right[long], period[long]
    order = np.lexsort((period, right, left))
    left, right, period = left[order], right[order], period[order]
    new = np.ones(len(left), bool)
    new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    left, right, period = left[new], right[new], period[new]
    order = np.lexsort((period, left))
    return left[order], right[order], period[order]


def _found(least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in blocks(batches):
            starts, stops, first = word_spans(data, at)
            left, right, period = runs(SpanHashes(data).of(starts, stops), first, least)
            covered = np.zeros(len(starts) + 1, np.int64)
            np.add.at(covered, left + period, 1)
            np.add.at(covered, right, -1)
            stays = np.cumsum(covered)[:-1] == 0
            text = np.searchsorted(first, np.arange(len(starts)), "right") - 1
            kept, owner = np.flatnonzero(stays), text[stays]
            after = np.concatenate(([False], owner[1:] == owner[:-1])) if len(kept) else np.zeros(0, bool)
            inside = np.zeros(len(data) + 1, np.int64)  # of a kept word, or the one space before it
            np.add.at(inside, starts[kept] - after, 1)
            np.add.at(inside, stops[kept], -1)
            inside = np.cumsum(inside)[:-1] > 0
            data = data.copy()
            data[starts[kept][after] - 1] = 32
            ends = np.concatenate(([0], np.cumsum(inside)))[at]
            collapsed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside].tobytes())])
            of = np.searchsorted(first, left, "right") - 1
            found = pa.StructArray.from_arrays([pa.array(x) for x in (left - first[of], right - left, period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(rows) + 1)).astype(np.int32), found)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first)), lists, collapsed.cast(pa.large_string()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of every text and the text without their repetitions.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are split at
    ASCII white space and compared exactly.  Returns one row per input row: ``doc_id``,
    ``n_words``, ``runs`` (structs of ``start`` (word number from 0), ``length`` and smallest
    ``period``, in words, by start, then period) and ``collapsed`` (the words that no run
    holds after its first period, joined by single spaces).  A run has ``least`` words at
    least.  Null texts count as empty: no words, no runs and an empty collapsed text.
    """
    return docs.select("doc_id", "text").mapInArrow(_found(least), f"doc_id long, n_words long, runs {RUNS}, collapsed string")
