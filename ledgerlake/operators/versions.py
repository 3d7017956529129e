"""Picking one version per key.

Re-sent deals, weekly registry snapshots and re-fetched tickets all leave
several rows per business key.  Choosing the winner with ``max_by`` over a
struct of ordering keys is one aggregation: each map task keeps only its local
winner per key before the shuffle (partial aggregation), so repeated versions
never travel, and each key's winner is a running maximum, so no key group is
buffered or ranked as a whole (as a ``row_number`` window would).  Spark plans
it as a sort-based aggregate because the buffer is a struct; it spills like a
sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def descending_nulls_last(c) -> Column:
    """Ordering key that prefers larger values and puts nulls last under ``max``.

    Under ``max`` a null already loses to any value, so the column is used as is.
    """
    return F.col(c) if isinstance(c, str) else c


def ascending_nulls_last(c, kind: str = "long") -> Column:
    """Ordering key that prefers smaller values and puts nulls last under ``max``.

    Integers are bit-inverted (``~x`` is strictly decreasing and never
    overflows); dates are mapped to minus their day number.  A null stays null
    and therefore loses to every value.
    """
    col = F.col(c) if isinstance(c, str) else c
    if kind == "long":
        return F.bitwise_not(col)
    if kind == "date":
        return -F.unix_date(col)
    raise ValueError(f"unsupported ordering kind: {kind}")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count_as: str | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` struct.

    ``order`` is a list of columns compared left to right.  When ``count_as``
    is given, the number of input rows per key is added under that name.
    ``extra_aggs`` are further aggregates over the key group.
    """
    keys = list(keys)
    value_cols = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in value_cols])
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    aggs = [F.max_by(row, ordering).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs.extend(extra_aggs)
    out = df.groupBy(*keys).agg(*aggs)
    tail = [c for c in out.columns if c not in keys and c != "_row"]
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols], *tail)


def transaction_order() -> list[Column]:
    """Winner among versions of one deal: latest ``landed_at``, then the largest
    amount, then the smallest property, resident and date, nulls last at each step."""
    return [
        F.col("landed_at"),
        descending_nulls_last("amount"),
        ascending_nulls_last("property_id"),
        ascending_nulls_last("resident_id"),
        ascending_nulls_last("transaction_date", "date"),
    ]


def dedup_transactions(transactions: DataFrame, versions_as: str | None = None) -> DataFrame:
    """Curated deals: one row per ``transaction_id`` (latest landed version)."""
    return latest_per_key(transactions, ["transaction_id"], transaction_order(), count_as=versions_as)


def current_snapshot(
    df: DataFrame,
    key: str,
    ts: str = "extracted_at",
    first_seen_as: str | None = None,
) -> DataFrame:
    """Latest snapshot row of each key of a registry loaded as periodic snapshots.

    Rows sharing a key and a snapshot time are copies, so the latest time
    alone picks the row.  Rows with a null key are left out.
    """
    extra = [F.min(ts).alias(first_seen_as)] if first_seen_as else []
    return latest_per_key(df.where(F.col(key).isNotNull()), [key], [F.col(ts)], extra_aggs=extra)


def upsert_snapshot(stored: DataFrame, snapshot_rows: DataFrame, key: str, ts: str = "extracted_at",
                    first_seen: str = "first_seen") -> DataFrame:
    """Fold snapshot rows into a current-version table keyed by ``key``: the
    latest ``ts`` wins, and ``first_seen`` keeps the earliest time the key was
    seen.  ``stored`` has the snapshot columns plus ``first_seen``."""
    incoming = snapshot_rows.where(F.col(key).isNotNull()).withColumn(first_seen, F.col(ts))
    both = stored.unionByName(incoming)
    attrs = [c for c in both.columns if c not in (key, first_seen)]
    agg = both.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in attrs]), F.col(ts)).alias("_row"),
        F.min(first_seen).alias(first_seen),
    )
    return agg.select(key, *[F.col(f"_row.{c}").alias(c) for c in attrs], first_seen)
