"""Windowed transaction metrics: streamed (written once each window closes) and
batch recomputations over the whole history.

Streamed queries read the tables as file streams and write an append-only
Parquet folder with its own checkpoint; the returned frame reads that folder
back through the sink's commit log.

Batch recomputations aggregate each side on the join key before joining
(``weighted_pairs``): a deal table with heavily repeated properties or a
registry with several snapshot versions per property shrinks to one row per
(property, window) and (property, group) before the shuffle join, so a hot
property never lands whole in one task and the join's size does not grow with
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.functions.time import event_time
from ledgerlake.operators.joins import weighted_pairs
from ledgerlake.operators.versions import current_snapshot, dedup_transactions
from ledgerlake.plans._common import flattened, read_result, run_to_folder, table
from ledgerlake.sources.lake import stream_table
from ledgerlake.streaming import metrics as M

CONDO_COLS = ["condominium_id", "window_start", "window_end", "transaction_count"]
RESIDENT_COLS = ["resident_id", "window_start", "window_end", "total_amount"]
TYPE_COLS = ["window_start", "window_end", "property_type", "transaction_count"]


# ---------------------------------------------------------------- streamed


def hourly_transactions_by_condominium(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Streamed transactions per condominium per hour (stream-stream join with
    dwellings), each window written once the 1-hour watermark passes its end."""
    config.tune(spark)
    df = M.transactions_by_condominium(stream_table(spark, lake_dir, "property_transactions"),
                                       stream_table(spark, lake_dir, "dwellings"))
    out = run_to_folder(spark, df, "hourly_transactions_by_condominium")
    return flattened(read_result(spark, out), CONDO_COLS)


def hourly_amount_by_resident(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Streamed exact amount per resident per hour, no join."""
    config.tune(spark)
    df = M.amount_by_resident(stream_table(spark, lake_dir, "property_transactions"))
    out = run_to_folder(spark, df, "hourly_amount_by_resident")
    return flattened(read_result(spark, out), RESIDENT_COLS)


def daily_transactions_by_property_type(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Streamed transactions per UTC day per property type as stored."""
    config.tune(spark)
    df = M.transactions_by_property_type(stream_table(spark, lake_dir, "property_transactions"),
                                         stream_table(spark, lake_dir, "dwellings"))
    out = run_to_folder(spark, df, "daily_transactions_by_property_type")
    return flattened(read_result(spark, out), TYPE_COLS)


def hourly_transactions_by_condominium_snapshot(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Streamed transactions per condominium per hour against a static dwellings
    snapshot: a stream-static join that keeps no join state."""
    config.tune(spark)
    df = M.transactions_by_condominium(stream_table(spark, lake_dir, "property_transactions"),
                                       table(spark, lake_dir, "dwellings"))
    out = run_to_folder(spark, df, "hourly_transactions_by_condominium_snapshot")
    return flattened(read_result(spark, out), CONDO_COLS)


def sliding_weekly_amount_by_condominium(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Streamed transaction value per condominium in 7-day windows sliding daily."""
    config.tune(spark)
    df = M.amount_by_condominium_sliding(stream_table(spark, lake_dir, "property_transactions"),
                                         stream_table(spark, lake_dir, "dwellings"))
    out = run_to_folder(spark, df, "sliding_weekly_amount_by_condominium")
    return flattened(read_result(spark, out), ["condominium_id", "window_start", "window_end", "total_amount"])


# ---------------------------------------------------------------- batch


def _dated(transactions: DataFrame, window: str) -> DataFrame:
    w = F.window(event_time("transaction_date"), window)
    return transactions.where(F.col("transaction_date").isNotNull()).select(
        "*", w.start.alias("window_start"), w.end.alias("window_end")
    )


def hourly_transactions_by_condominium_batch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Transactions per condominium per hour over the whole history, every window included."""
    config.tune(spark)
    tx = _dated(table(spark, lake_dir, "property_transactions").select("property_id", "transaction_date", "transaction_id")
                .where(F.col("transaction_id").isNotNull()), M.HOUR)
    dw = table(spark, lake_dir, "dwellings").select("property_id", "condominium_id")
    out = weighted_pairs(tx, dw, "property_id", ["window_start", "window_end"], ["condominium_id"])
    return out.select("condominium_id", "window_start", "window_end", F.col("pairs").alias("transaction_count"))


def hourly_amount_by_resident_batch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Exact amount per resident per hour over the whole history."""
    config.tune(spark)
    tx = _dated(table(spark, lake_dir, "property_transactions").select("resident_id", "transaction_date", "amount"), M.HOUR)
    return tx.groupBy("resident_id", "window_start", "window_end").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_amount")
    ).select(*RESIDENT_COLS)


def daily_transactions_by_property_type_batch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Transactions per UTC day per property type over the whole history."""
    config.tune(spark)
    tx = _dated(table(spark, lake_dir, "property_transactions").select("property_id", "transaction_date", "transaction_id")
                .where(F.col("transaction_id").isNotNull()), M.DAY)
    dw = table(spark, lake_dir, "dwellings").select("property_id", "property_type")
    out = weighted_pairs(tx, dw, "property_id", ["window_start", "window_end"], ["property_type"])
    return out.select("window_start", "window_end", "property_type", F.col("pairs").alias("transaction_count"))


def hourly_transactions_by_condominium_curated(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hourly transactions per condominium on curated data: deduplicated deals
    against the current version of each dwelling, every window included."""
    config.tune(spark)
    deals = dedup_transactions(table(spark, lake_dir, "property_transactions"))
    dwell = current_snapshot(table(spark, lake_dir, "dwellings"), "property_id").select("property_id", "condominium_id")
    tx = _dated(deals.select("property_id", "transaction_date"), M.HOUR)
    out = weighted_pairs(tx, dwell, "property_id", ["window_start", "window_end"], ["condominium_id"])
    return out.select("condominium_id", "window_start", "window_end", F.col("pairs").alias("transaction_count"))
