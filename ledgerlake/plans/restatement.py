"""Metrics that late data has made wrong, and their restatement.

Streams drop rows that arrive after their window closed, so what they published can
fall short of what all rows add up to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.functions.time import event_time
from ledgerlake.operators.windows import closed_windows
from ledgerlake.plans import metrics, replay
from ledgerlake.plans._common import table

KEY = ["metric", "group_key", "window_start"]


def _long(results: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Results by metric name, each with its group and value column, as one table."""
    parts = [df.select(F.lit(name).alias("metric"), F.col(group).cast("string").alias("group_key"), "window_start", "window_end",
                       F.col(value).cast("decimal(20,2)").alias("value")) for name, (df, group, value) in results.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def published_metrics(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What the three metric streams wrote while rows arrived in landing order."""
    return _long({
        "amount_by_resident": (replay.hourly_amount_by_resident_replay(spark, lake_dir), "resident_id", "total_amount"),
        "transactions_by_condominium": (
            replay.counts_in_landing_order(spark, lake_dir, "condominium_id", "1 hour"), "condominium_id", "transaction_count"),
        "transactions_by_property_type": (
            replay.counts_in_landing_order(spark, lake_dir, "property_type", "1 day"), "property_type", "transaction_count"),
    })


def complete_metrics(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The same metrics over all rows, for the windows that are closed."""
    every = _long({
        "amount_by_resident": (metrics.hourly_amount_by_resident_batch(spark, lake_dir), "resident_id", "total_amount"),
        "transactions_by_condominium": (
            metrics.hourly_transactions_by_condominium_batch(spark, lake_dir), "condominium_id", "transaction_count"),
        "transactions_by_property_type": (
            metrics.daily_transactions_by_property_type_batch(spark, lake_dir), "property_type", "transaction_count"),
    })
    times = table(spark, lake_dir, "property_transactions").select(event_time("transaction_date").alias("event_time"))
    return closed_windows(every, times)


def _same_window(a: str, b: str) -> Column:
    return F.expr(" and ".join(f"{a}.{k} <=> {b}.{k}" for k in KEY))


def wrong_windows(published: DataFrame, complete: DataFrame) -> DataFrame:
    """Windows whose complete value was not published, or another one was."""
    p, c = published.withColumn("_known", F.lit(True)).alias("p"), complete.alias("c")
    both = c.join(p.hint("shuffle_hash"), _same_window("c", "p"), "left")  # a row per window on either side: no need to sort them
    return both.where(F.col("_known").isNull() | ~F.col("c.value").eqNullSafe(F.col("p.value"))).select(
        *[f"c.{k}" for k in KEY], "c.window_end", F.col("p.value").alias("published_value"), F.col("c.value").alias("restated_value"))


def restated(published: DataFrame, wrong: DataFrame) -> DataFrame:
    """The published table with its wrong windows replaced; all others stay as they were."""
    right = published.alias("p").join(wrong.alias("w").hint("shuffle_hash"), _same_window("p", "w"), "left_anti")
    return right.unionByName(wrong.select(*KEY, "window_end", F.col("restated_value").alias("value")))


def late_data_restatement(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find the published windows that late data has made wrong and write the restated
    results beside the published ones; returns the corrections."""
    root = config.work_dir(spark, "restatement")
    published_metrics(spark, lake_dir).write.parquet(f"{root}/published")
    published = spark.read.parquet(f"{root}/published")
    wrong_windows(published, complete_metrics(spark, lake_dir)).write.parquet(f"{root}/corrections")
    wrong = spark.read.parquet(f"{root}/corrections")
    restated(published, wrong).write.parquet(f"{root}/restated")
    return wrong
