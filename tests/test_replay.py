import pytest
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.functions.time import utc_date
from ledgerlake.plans import replay
from ledgerlake.streaming import metrics as M
from ledgerlake.streaming.replay import replay_by_landing_day
from tests.oracle import  rows_of_spark


def test_batch_replay_equals_a_real_landing_order_stream(spark, odd, tmp_path):
    """Deliver six landing days of real rows one day per micro-batch (with
    repeats and null dates from the odd table) and compare the streamed
    amounts and dropped-row counts with the batch replay over the same rows."""
    tx = spark.read.parquet(f"{odd}/property_transactions.parquet").withColumn("_d", utc_date("landed_at"))
    days = sorted(r._d for r in tx.select("_d").distinct().orderBy("_d").limit(40).collect())[::7][:6]
    subset = tx.where(F.col("_d").isin(days)).drop("_d")
    lake = str(tmp_path / "lake")
    subset.write.parquet(f"{lake}/property_transactions.parquet")
    expected = replay.hourly_amount_by_resident_replay(spark, lake)

    out, progress = replay_by_landing_day(spark, subset, M.amount_by_resident, config.work_dir(spark, "replay-check"), days)
    streamed = spark.read.parquet(out).select(
        "resident_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "total_amount")
    assert rows_of_spark(streamed) == rows_of_spark(expected)
    late = replay.late_transaction_drops(spark, lake).count()
    assert late > 0
    # Spark counts dropped rows after partial aggregation, so late rows of one
    # resident-hour in one task count once.
    assert 0 < sum(p["dropped_rows"] for p in progress) <= late
