"""Stream-stream joins and windowed sums on an integer key whose state holds blocks of rows.

A join of two streams keeps every row it has seen, a windowed sum every group of its open
windows, and each row costs several accesses to the state store.  Here the rows that one
micro-batch brings for ``2 ** BITS`` neighbouring keys are packed first and travel, wait and
meet as one row.  Packing happens within a micro-batch and keeps no state of its own, so late
rows and restarts are treated as in a join or sum of single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BITS = 7
SUM_BITS = 10  # for sums by time, where few of a block's keys have one at any one time
FOLD_AFTER = 64  # record batches
NEIGHBOUR_BITS = 5
SUMS = "struct<at:array<int>,value:array<bigint>>"  # far cheaper to copy than a list of structs


def _blocks(rows: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    return rows.select(F.shiftright(key, bits).cast("long").alias("block"), F.col(key).bitwiseAND((1 << bits) - 1).cast("int").alias("at"),
                       *[c for c in rows.columns if c != key])


def _structs(columns: list[pa.Array], names: list[str]) -> pa.Array:
    return pa.StructArray.from_arrays(columns, names)


def _as_list(values: pa.Array, ends: list[int] | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def by_key(rows: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """``block`` and ``slots``: per key of the block, the other columns of its rows."""
    rows = rows.where(F.col(key).isNotNull())
    others = [c for c in rows.columns if c != key]
    slots = 1 << bits

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by("at")
            ends = np.searchsorted(ordered["at"].to_numpy(), np.arange(slots + 1))
            rows_of = _as_list(_structs([ordered[c] for c in others], others), ends)
            yield pa.record_batch([ordered["block"][:1], _as_list(rows_of, [0, slots])], ["block", "slots"])

    item = StructType([rows.schema[c] for c in others]).simpleString()
    return _blocks(rows, key, bits).groupBy("block").applyInArrow(pack, f"block long, slots array<array<{item}>>")


def in_order(rows: DataFrame, key: str) -> DataFrame:
    """``block`` and ``rows``: a list of ``at``, the key's place in the block, and the other columns."""
    rows = rows.where(F.col(key).isNotNull())
    names = ["at", *(c for c in rows.columns if c != key)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = _as_list(_structs([batch[c] for c in names], names), [0, batch.num_rows])
            yield pa.record_batch([batch["block"][:1], listed], ["block", "rows"])

    blocks = _blocks(rows, key)
    item = StructType([blocks.schema[c] for c in names]).simpleString()
    return blocks.groupBy("block").applyInArrow(pack, f"block long, rows array<{item}>")


def _summed(packed: DataFrame, flat: Callable[[pa.RecordBatch], pa.Table]) -> DataFrame:
    """One row for each ``block`` and ``event_time``, with the sums of what ``flat`` finds in its rows
    (``event_time``, ``at`` and ``value``) as two lists, ``rows.at`` and ``rows.value``."""

    def summed(parts: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(parts).group_by(["event_time", "at"], use_threads=False)  # each core has its own task
        return found.aggregate([("value", "sum")]).rename_columns(["event_time", "at", "value"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for batch in batches:
            block = batch["block"][0]
            held.append(summed([flat(batch)]))
            if len(held) == FOLD_AFTER:
                held = [summed(held)]
        found = summed(held).sort_by("event_time").combine_chunks().to_batches()[0]
        times = found["event_time"]
        micros = times.cast(pa.int64()).to_numpy()
        starts = np.flatnonzero(np.r_[True, micros[1:] != micros[:-1]])
        ends = np.r_[starts, len(micros)]
        listed = _structs([_as_list(found["at"], ends), _as_list(found["value"], ends)], ["at", "value"])
        yield pa.record_batch([pa.array([block.as_py()] * len(starts), pa.int64()), times.take(pa.array(starts)), listed],
                              ["block", "event_time", "rows"])

    return packed.groupBy("block").applyInArrow(pack, f"block long, event_time timestamp, rows {SUMS}")


def summed_by_time(rows: DataFrame, key: str) -> DataFrame:
    """``block`` (of ``2 ** SUM_BITS`` keys), ``event_time`` and ``rows``: lists of ``at`` and of the sums of ``value``.

    ``rows`` has the key, ``event_time`` and a long ``value``.  Rows without a key are kept,
    in a block that joins nothing, because they move the watermark too.
    """
    return _summed(_blocks(rows.select(key, "event_time", "value"), key, SUM_BITS),
                   lambda batch: pa.Table.from_batches([batch.select(["event_time", "at", "value"])]))


def matched(packed: DataFrame, homes: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """All pairs of rows with equal keys, unpacked: ``key``, the other columns of ``packed`` and
    of its rows, and the columns of ``homes`` (from ``by_key`` with the same ``bits``)."""
    kept = [c for c in packed.columns if c not in ("block", "rows")]
    both = packed.join(homes, "block")
    if isinstance(packed.schema["rows"].dataType, StructType):
        fields, one = ["at", "value"], _one_by_one(both, "block", "slots", *kept)
    else:
        fields = packed.schema["rows"].dataType.elementType.fieldNames()
        one = both.select("block", "slots", *kept, F.inline("rows"))
    return one.select((F.shiftleft("block", bits) + F.col("at")).alias(key), *kept, *fields[1:], F.inline(F.get("slots", "at")))


def summed_by_window(rows: DataFrame, key: str, delay: str, window: str) -> DataFrame:
    """``key``, ``window`` and the sum of ``value`` for every window of a stream that has closed.

    ``rows`` is as for ``summed_by_time``, but those without a key have sums too.  What each
    micro-batch brings waits as rows of its own, told apart by the micro-batch's time.  All
    rows of a window are let go together, and are added up then.
    """
    packed = summed_by_time(rows, key).withWatermark("event_time", delay).withColumn("packed_at", F.current_timestamp())
    closed = packed.groupBy("block", F.window("event_time", window), "packed_at", F.unix_micros("event_time").alias("time")).agg(
        F.first("rows").alias("rows")).select("block", F.col("window.start").alias("event_time"), "rows")

    def flat(batch: pa.RecordBatch) -> pa.Table:
        at, value = (pc.struct_field(batch["rows"], c) for c in ("at", "value"))
        return pa.table([batch["event_time"].take(pc.list_parent_indices(at)), pc.list_flatten(at), pc.list_flatten(value)],
                        ["event_time", "at", "value"])

    return unpacked(_summed(closed, flat), key, "event_time").select(key, F.window("event_time", window), "value")


def _one_by_one(summed: DataFrame, *others: str) -> DataFrame:
    """``others``, ``at`` and ``value`` of every sum in the ``rows`` of ``summed``."""
    placed = summed.select(*others, F.col("rows.value").alias("values"), F.posexplode("rows.at").alias("place", "at"))
    return placed.select(*others, "at", F.get("values", "place").alias("value"))


def unpacked(summed: DataFrame, key: str, *others: str) -> DataFrame:
    """``key``, ``others`` and ``value`` of every sum in the ``rows`` of ``summed``."""
    return _one_by_one(summed, "block", *others).select(
        (F.shiftleft("block", SUM_BITS) + F.col("at")).alias(key), *others, "value")


def counted_by_window(rows: DataFrame, key: str, window: str) -> DataFrame:
    """``key``, ``window`` and the sum of ``value``, where null counts as 0, for every window of a stream that has closed.

    The state has one row for each window and ``2 ** NEIGHBOUR_BITS`` neighbouring keys, with a sum for
    each key.  It suits keys of which many have rows in any one window.
    """
    at = F.coalesce(F.col(key).bitwiseAND((1 << NEIGHBOUR_BITS) - 1).cast("int"), F.lit(0))
    placed = rows.select(F.shiftright(key, NEIGHBOUR_BITS).alias("block"), "event_time", at.alias("at"), F.coalesce("value", F.lit(0)).alias("value"))
    sums = [F.sum(F.when(F.col("at") == i, F.col("value"))).alias(f"at_{i}") for i in range(1 << NEIGHBOUR_BITS)]
    return one_per_key(placed.groupBy("block", F.window("event_time", window)).agg(*sums).select(
        "block", "window", F.array(*[f"at_{i}" for i in range(len(sums))]).alias("sums")), key)


def one_per_key(neighbours: DataFrame, key: str) -> DataFrame:
    """``key``, ``window`` and ``value`` of every key that has one in ``sums``, a list by place in the block."""
    return neighbours.select("block", "window", F.posexplode("sums").alias("at", "value")).where("value is not null").select(
        (F.shiftleft("block", NEIGHBOUR_BITS) + F.col("at")).alias(key), "window", "value")
