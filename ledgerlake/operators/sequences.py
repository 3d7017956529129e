"""Ordered scans per key: predecessors, change detection and sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_starts(df: DataFrame, key: str, ts: str, attrs: Sequence[str]) -> DataFrame:
    """Rows where an entity's attributes differ from its previous snapshot
    (nulls equal), i.e. the first row of each version, with ``valid_to`` = the
    start of the next version (null for the current one)."""
    w = Window.partitionBy(key).orderBy(ts)
    prev = F.lag(F.struct(*[F.col(a) for a in attrs])).over(w)
    marked = df.withColumn("_prev", prev)
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col(f"_prev.{a}"))
    starts = marked.where(F.col("_prev").isNull() | ~same).drop("_prev")
    return starts.withColumn("valid_to", F.lead(ts).over(w))


def sessions(
    df: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's events into sessions: each event opens
    ``[t, t + gap)`` and overlapping or touching intervals merge.

    Events are first aggregated per (key, t) with partial aggregation, so a
    key with a huge number of events is reduced to its distinct times before
    the ordered scan; for date-based event times that is at most one row per
    day.  Returns key, session_start, session_end, events and one sum per
    column of ``sums`` (nulls ignored).
    """
    per_time = df.groupBy(key, time_col).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in sums]
    )
    w = Window.partitionBy(key).orderBy(time_col)
    prev = F.lag(time_col).over(w)
    gap = F.unix_seconds(F.col(time_col)) - F.unix_seconds(prev)
    starts = per_time.withColumn("_new", F.when(prev.isNull() | (gap > gap_seconds), 1).otherwise(0))
    numbered = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_sid").agg(
        F.min(time_col).alias("session_start"),
        (F.max(time_col) + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.sum("_n").alias("events"),
        *[F.sum(c).alias(c) for c in sums],
    ).drop("_sid")


def extend_history(history: DataFrame, snapshots: DataFrame, key: str, ts: str, attrs: Sequence[str]) -> DataFrame:
    """Apply snapshot loads to a slowly changing history.

    ``history`` has ``key``, ``attrs``, ``valid_from``, ``valid_to`` and ``is_current``;
    ``snapshots`` holds the rows of one or more loads (time ``ts``), all later than the
    versions in the history.  A key whose attributes changed (nulls equal) gets its open
    version closed at the load time and a new open version; closed versions, keys absent
    from the loads and unchanged keys stay as they are.
    """
    past = history.where("valid_to is not null")
    still_open = history.where("valid_to is null").select(key, *attrs, F.col("valid_from").alias(ts))
    versions = version_starts(still_open.union(snapshots.select(key, *attrs, ts).distinct()), key, ts, attrs)
    return past.unionByName(versions.withColumnRenamed(ts, "valid_from").withColumn("is_current", F.col("valid_to").isNull()))


def ordered_lag(df: DataFrame, key: str, day: str, number: str, cols: Sequence[str], width: int = 1_000_000,
                prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` in the previous row of the same ``key``,
    ordered by ``day`` and the unique integer ``number``.

    A key's rows are cut into buckets of one day and ``width`` numbers, so a heavily
    used key spreads over many tasks.  The first row of a bucket takes its values from
    the last row of the key's previous bucket.
    """
    bucket = [key, day, "_range"]
    rows = df.withColumns({"_range": F.floor(F.col(number) / width), "_row": F.struct(*cols)})
    lasts = rows.groupBy(*bucket).agg(F.max_by("_row", number).alias("_last"))
    before = lasts.select(*bucket, F.lag("_last").over(Window.partitionBy(key).orderBy(day, "_range")).alias("_before"))
    inside = rows.withColumn("_prev", F.lag("_row").over(Window.partitionBy(*bucket).orderBy(number)))
    prev = F.coalesce("_prev", "_before")
    return inside.join(before, bucket, "left").select(*df.columns, *[prev[c].alias(f"{prefix}{c}") for c in cols])
