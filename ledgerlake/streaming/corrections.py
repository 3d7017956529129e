"""Metrics that correct themselves while late deals and dwellings keep streaming in.

Every window is shown at once and corrected with each arrival, so nothing comes too late.  Below
the job's root:

* ``deals`` and ``dwellings``: what earlier arrivals brought, summed up per property,
* ``changes``: what each arrival adds to the published values,
* ``late``: the deals that a stream with a watermark would have dropped,
* ``arrivals``: the lasting record of applied arrivals, written last.

Everything is kept per micro-batch, and readers count recorded batches only.  A batch that is
run again replaces its own files, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.functions.time import event_time, utc_date
from ledgerlake.operators.merge import content_checksum, read_if_present
from ledgerlake.operators.replay import watermarks_by_day
from ledgerlake.streaming.runner import await_all
from ledgerlake.streaming.sinks import start_batch_callback

HOUR, DAY = 3600, 86_400
# Metrics that count deals through their dwelling: group column and window length.
COUNTS = {"transactions_by_condominium": ("condominium_id", HOUR), "transactions_by_property_type": ("property_type", DAY)}


def _applied(spark: SparkSession, root: str, name: str, before: int) -> DataFrame | None:
    """Rows of ``name`` that recorded batches before ``before`` brought."""
    record = read_if_present(spark, f"{root}/arrivals")
    if record is None:
        return None
    done = record.where(F.col("batch") < before).select("batch").distinct()
    return spark.read.option("basePath", f"{root}/{name}").parquet(f"{root}/{name}").join(done, "batch", "left_semi").drop("batch")


def _windowed(rows: DataFrame, metric: str, group: str, seconds: int, value, updated) -> DataFrame:
    start = event_time("transaction_date")
    return rows.groupBy(F.col(group).cast("string").alias("group_key"), "transaction_date").agg(
        F.sum(value).cast("decimal(20,2)").alias("value"), F.max(updated).alias("updated_at")).select(
        F.lit(metric).alias("metric"), "group_key", start.alias("window_start"),
        (start + F.make_dt_interval(secs=F.lit(seconds))).alias("window_end"), "value", "updated_at")


def apply_arrivals(rows: DataFrame, batch: int, root: str) -> None:
    """Apply the arrivals (one per source and UTC day) that ``rows`` brings.

    ``rows`` has ``source``, ``at`` (when the row arrived) and a ``deal`` or a ``dwelling``.  An
    arrival that was applied before, by source, day and content, changes nothing.
    """
    spark = rows.sparkSession
    dated = rows.withColumn("day", utc_date("at"))
    seen = dated.groupBy("source", "day").agg(
        content_checksum("deal", "dwelling").alias("content"),
        F.max(event_time("deal.transaction_date")).alias("latest"))
    record = read_if_present(spark, f"{root}/arrivals")
    if record is not None:
        record = record.where(F.col("batch") != batch)
        seen = seen.join(record.select("source", "day", "content"), ["source", "day", "content"], "left_anti")
    new = seen.withColumn("batch", F.lit(batch)).checkpoint()
    if new.isEmpty():
        return
    fresh = dated.join(new.select("source", "day"), ["source", "day"], "left_semi")

    def put(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}/batch={batch}")

    deals = fresh.where("source = 'deals'").select("day", "at", "deal.*").where("transaction_date is not null")
    sums = put(deals.where("property_id is not null and transaction_id is not null").groupBy("property_id", "transaction_date").agg(
        F.count("*").alias("deals"), F.max("at").alias("landed_at")), "deals")
    homes = put(fresh.where("source = 'dwellings'").select("at", "dwelling.*").where("property_id is not null").groupBy(
        "property_id", "condominium_id", "property_type").agg(F.count("*").alias("rows"), F.max("at").alias("extracted_at")), "dwellings")
    # New deals meet all dwellings, old deals the new dwellings.
    old_sums, old_homes = _applied(spark, root, "deals", batch), _applied(spark, root, "dwellings", batch)
    pairs = sums.join(homes if old_homes is None else homes.unionByName(old_homes), "property_id")
    if old_sums is not None:
        pairs = pairs.unionByName(old_sums.join(homes, "property_id"))
    changes = [_windowed(deals, "amount_by_resident", "resident_id", HOUR, F.col("amount"), F.col("at"))] + [
        _windowed(pairs, metric, group, seconds, F.col("deals") * F.col("rows"), F.greatest("landed_at", "extracted_at"))
        for metric, (group, seconds) in COUNTS.items()]
    put(reduce(DataFrame.union, changes), "changes")

    days = new.where("source = 'deals'").select("day", "latest")
    if record is not None:
        days = days.union(record.where("source = 'deals'").select("day", "latest"))
    marks = watermarks_by_day(days, "day", "latest", HOUR)
    closed = event_time("transaction_date") + F.make_dt_interval(secs=F.lit(HOUR)) <= F.col("watermark")
    put(deals.join(marks, "day").where(closed).drop("day", "at"), "late")
    new.coalesce(1).write.mode("append").parquet(f"{root}/arrivals")


def correct_metrics(transactions: DataFrame, dwellings: DataFrame, root: str) -> None:
    """Bring the metrics below ``root`` up to date with two streams of landed rows."""
    config.tune(transactions.sparkSession)
    sides = {"deals": (transactions, "landed_at", "deal"), "dwellings": (dwellings, "extracted_at", "dwelling")}
    rows = [df.select(F.lit(source).alias("source"), F.col(time).alias("at"), *(
        (F.struct(*df.columns) if name == own else F.lit(None).cast(sides[other][0].schema)).alias(name)
        for other, (_, _, name) in sides.items())) for source, (df, time, own) in sides.items()]
    await_all(transactions.sparkSession, [start_batch_callback(
        rows[0].union(rows[1]), f"{root}/checkpoint", lambda batch, number: apply_arrivals(batch, number, root))])


def published_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every window of the three metrics with its value by now and when that last changed."""
    changes = _applied(spark, root, "changes", 1 << 62)
    return changes.groupBy("metric", "group_key", "window_start", "window_end").agg(
        F.sum("value").cast("decimal(20,2)").alias("value"), F.max("updated_at").alias("updated_at"))


def late_deals(spark: SparkSession, root: str) -> DataFrame:
    """Deals that landed after their window would have closed, with the watermark at that time."""
    return _applied(spark, root, "late", 1 << 62)
