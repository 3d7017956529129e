"""Replaying landed rows through a real stream, one micro-batch per landing day.

This is the exact streaming behaviour that ``operators.replay`` computes as
one batch job; it runs one micro-batch (and one restart on the same
checkpoint) per landing day, so it suits bounded backfills and checks rather
than whole histories.  Each day's rows are appended to a staging folder and
the query is run until caught up; the dropped-row counts of every
micro-batch are taken from the query progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.time import utc_date
from ledgerlake.sources.lake import stream_files
from ledgerlake.streaming.runner import await_all
from ledgerlake.streaming.sinks import start_parquet_sink


def replay_by_landing_day(
    spark: SparkSession,
    transactions: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    root: str,
    days: list | None = None,
) -> tuple[str, list[dict]]:
    """Stream ``transactions`` in landing-day order through ``build`` (a
    function from the transaction stream to a streaming result) into
    ``root/out``.  Returns the output folder and, per micro-batch, its batch
    id, input rows and rows dropped by the watermark (as Spark counts them:
    after partial aggregation, so late rows of one group in one task count
    once, and those of neighbouring residents on one day too)."""
    staged = transactions.withColumn("_day", utc_date("landed_at"))
    if days is None:
        # One row per landing day: bounded by the calendar.
        days = [r._day for r in staged.select("_day").distinct().orderBy("_day").collect()]
    staging = f"{root}/staging"
    spark.createDataFrame([], schemas.TRANSACTIONS).write.parquet(staging)
    query_frame = build(stream_files(spark, staging, schemas.TRANSACTIONS))
    progress: list[dict] = []
    for day in days:
        staged.where(F.col("_day") == F.lit(day)).drop("_day").write.mode("append").parquet(staging)
        q = start_parquet_sink(query_frame, f"{root}/out", f"{root}/checkpoint")
        await_all(spark, [q])
        for p in q.recentProgress:
            dropped = sum(int(s.get("numRowsDroppedByWatermark", 0)) for s in p.get("stateOperators", []))
            progress.append({"batch_id": p["batchId"], "input_rows": p["numInputRows"], "dropped_rows": dropped})
    return f"{root}/out", progress
