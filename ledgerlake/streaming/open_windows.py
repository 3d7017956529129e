"""What stopped metric streams still hold back: their open windows, read from their state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.streaming.blocks import NEIGHBOUR_BITS, one_per_key, unpacked
from ledgerlake.streaming.metrics import amount
from ledgerlake.streaming.transform import sink_paths

# Group column of each metric.
GROUPS = {
    "transactions_by_condominium": "condominium_id",
    "amount_by_resident": "resident_id",
    "transactions_by_property_type": "property_type",
}


def open_windows(spark: SparkSession, processed_root: str) -> DataFrame:
    """Windows that the metric streams below ``processed_root`` have values for but haven't
    written yet: ``metric``, ``group_key`` (as text), ``window_start``, ``window_end`` and ``value``.

    Reads the last committed state of each stopped stream and changes nothing.
    """
    config.tune(spark)
    parts = []
    for metric, (_, checkpoint) in sink_paths(processed_root).items():
        group = GROUPS[metric]
        state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)  # the aggregation comes first
        if metric == "amount_by_resident":  # it holds a block of sums for each micro-batch
            sums = unpacked(state.select("key.block", "key.window", F.col("value.first").alias("rows")), group, "window")
            held = sums.groupBy(group, "window").agg(amount(F.sum("value")).alias("value"))
        elif metric == "transactions_by_condominium":  # neighbours share a row, with a sum for each
            sums = F.array(*[F.col(f"sums.at_{i}") for i in range(1 << NEIGHBOUR_BITS)])
            fields = ",".join(f"at_{i}:bigint" for i in range(1 << NEIGHBOUR_BITS))
            named = state.select("key.block", "key.window", F.col("value").cast(f"struct<{fields}>").alias("sums"))  # all are called sum
            held = one_per_key(named.select("block", "window", sums.alias("sums")), group)
        else:
            held = state.select(f"key.{group}", "key.window", F.expr("coalesce(value.sum, 0)").alias("value"))
        parts.append(held.select(F.lit(metric).alias("metric"), F.col(group).cast("string").alias("group_key"), F.col(
            "window.start").alias("window_start"), F.col("window.end").alias("window_end"), F.col("value").cast("decimal(20,2)")))
    return reduce(DataFrame.union, parts)
