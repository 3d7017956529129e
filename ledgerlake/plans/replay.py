"""Metrics as a stream would produce them when rows arrive in landing order.

Aggregates drop a row when its window already closed at its arrival; the
stream-stream join drops a fact whose own event time is at or before the
watermark at its arrival (and then aggregates drop a joined pair whose window
closed when the pair formed).  Windows are reported once the final watermark
passes their end.  See ``operators.replay`` for why this runs as one batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.time import event_time, utc_date
from ledgerlake.operators.replay import watermarks_by_day, with_watermark_at_arrival
from ledgerlake.plans._common import table

HOUR_S = 3600


def _arrivals(spark: SparkSession, lake_dir: str, window: str = "1 hour") -> DataFrame:
    tx = table(spark, lake_dir, "property_transactions")
    w = F.window(event_time("transaction_date"), window)
    return tx.select(
        "*", event_time("transaction_date").alias("event_time"), utc_date("landed_at").alias("batch_day"),
        w.end.alias("window_end"), w.start.alias("window_start"),
    ).where(F.col("event_time").isNotNull())


def _final_bound(rows: DataFrame) -> DataFrame:
    return rows.agg((F.max("event_time") - F.make_dt_interval(secs=F.lit(HOUR_S))).alias("_final"))


def _late_marked(spark: SparkSession, lake_dir: str) -> DataFrame:
    rows = _arrivals(spark, lake_dir)
    wm = watermarks_by_day(rows, "batch_day", "event_time", HOUR_S)
    marked = with_watermark_at_arrival(rows, "batch_day", wm)
    return marked.withColumn("_late", F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark")))


def late_transaction_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows a landing-order stream discards as too late for the hourly amount
    per resident, with the watermark that rejected them."""
    return _late_marked(spark, lake_dir).where("_late").select(
        "transaction_id", "resident_id", "transaction_date", "landed_at", "watermark"
    )


def hourly_amount_by_resident_replay(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Amount per resident per hour from the rows a landing-order stream keeps."""
    marked = _late_marked(spark, lake_dir)
    kept = marked.where(~F.col("_late"))
    agg = kept.groupBy("resident_id", "window_start", "window_end").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_amount")
    )
    bound = _final_bound(marked)
    return agg.join(F.broadcast(bound), F.col("window_end") <= F.col("_final"), "inner").select(
        "resident_id", "window_start", "window_end", "total_amount"
    )


def counts_in_landing_order(spark: SparkSession, lake_dir: str, group: str, window: str) -> DataFrame:
    """Transactions per ``window`` and dwelling column ``group`` when transactions
    arrive by landing day and dwellings by extraction day, joined as two streams.

    Both sides are aggregated before the join (facts per property, hour and
    arrival day; dwellings per property, condominium and arrival day), since
    every drop rule depends only on those values.
    """
    facts = _arrivals(spark, lake_dir, window)
    dw = table(spark, lake_dir, "dwellings").select(
        "property_id", group, utc_date("extracted_at").alias("batch_day"))
    wm = watermarks_by_day(facts, "batch_day", "event_time", HOUR_S, all_days=dw)
    # The join drops a fact at or before the watermark at its arrival.
    f = with_watermark_at_arrival(facts, "batch_day", wm).where(
        F.col("watermark").isNull() | (F.col("event_time") > F.col("watermark"))
    ).where(F.col("property_id").isNotNull())
    fa = f.groupBy("property_id", "window_start", "window_end", F.col("batch_day").alias("f_day")).agg(
        F.count("transaction_id").alias("nf"))
    da = dw.where(F.col("property_id").isNotNull()).groupBy(
        "property_id", group, F.col("batch_day").alias("d_day")).agg(F.count(F.lit(1)).alias("nd"))
    pairs = fa.join(da, "property_id").withColumn("batch_day", F.greatest("f_day", "d_day"))
    # The aggregate drops a pair whose window closed before the pair formed.
    kept = pairs.join(wm, "batch_day", "left").where(
        F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    counts = kept.groupBy(group, "window_start", "window_end").agg(
        F.sum(F.col("nf") * F.col("nd")).alias("transaction_count"))
    bound = _final_bound(facts)
    return counts.join(F.broadcast(bound), F.col("window_end") <= F.col("_final"), "inner").select(
        group, "window_start", "window_end", "transaction_count")


def condominium_counts_landing_order_replay(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hourly transactions per condominium as two streams in landing order count them."""
    return counts_in_landing_order(spark, lake_dir, "condominium_id", "1 hour")
