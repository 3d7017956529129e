"""The three event-time transaction metrics, as functions that accept batch
or streaming frames alike.

* transactions per condominium per hour (through the dwelling's condominium),
* amount per resident per hour (no join),
* transactions per day per property type.

On a stream, the watermark of ``delay`` on the event time makes the aggregate
emit each window once it closes (append mode).  On a batch frame the watermark
is a no-op and every window is returned.  The join with dwellings is an inner
equi-join on ``property_id``; on two streams it is a stream-stream join that
keeps both sides in state (no time bound: dwellings carry no event time), so a
deal also matches a dwelling row that lands later.  Passing a static dwellings
frame gives a stream-static join that keeps no join state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.time import event_time
from ledgerlake.streaming import blocks

HOUR = "1 hour"
DAY = "1 day"


def dated(transactions: DataFrame) -> DataFrame:
    """Event time = business date at 00:00 UTC; rows without a date never count."""
    return transactions.withColumn("event_time", event_time("transaction_date")).where(F.col("event_time").isNotNull())


def prepare_transactions(transactions: DataFrame, delay: str = HOUR) -> DataFrame:
    """Dated transactions, watermarked by ``delay``."""
    return dated(transactions).withWatermark("event_time", delay)


def join_dwellings(transactions: DataFrame, dwellings: DataFrame, dwelling_col: str, value: str, delay: str) -> DataFrame:
    """``event_time``, ``value`` (a long) and ``dwelling_col`` for the pairs of deals and dwellings
    with equal ``property_id``.

    On two streams, the deals of one day and property come as one row with the sum of their
    values, and the join's state holds blocks of neighbouring properties.
    """
    homes = dwellings.select("property_id", dwelling_col)
    if not (transactions.isStreaming and dwellings.isStreaming):
        deals = prepare_transactions(transactions, delay).select("property_id", "event_time", F.expr(value).alias("value"))
        return deals.join(homes, "property_id").drop("property_id")
    deals = dated(transactions).select("property_id", "event_time", F.expr(value).alias("value"))
    packed = blocks.summed_by_time(deals, "property_id").withWatermark("event_time", delay)
    return blocks.matched(packed, blocks.by_key(homes, "property_id", blocks.SUM_BITS), "property_id", blocks.SUM_BITS).drop("property_id")


# A deal counts when it has an id.
DEALS = "if(transaction_id is null, null, 1L)"
HUNDREDTHS = "cast(amount * 100 as bigint)"


def amount(hundredths: Column) -> Column:
    return (hundredths / F.lit(100).cast("decimal(3,0)")).cast("decimal(20,2)")


def transactions_by_condominium(transactions: DataFrame, dwellings: DataFrame, delay: str = HOUR, window: str = HOUR) -> DataFrame:
    pairs = join_dwellings(transactions, dwellings, "condominium_id", DEALS, delay)
    if transactions.isStreaming:
        return blocks.counted_by_window(pairs, "condominium_id", window).withColumnRenamed("value", "transaction_count")
    return pairs.groupBy("condominium_id", F.window("event_time", window)).agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("transaction_count")
    )


def amount_by_resident(transactions: DataFrame, delay: str = HOUR, window: str = HOUR) -> DataFrame:
    if transactions.isStreaming:
        deals = dated(transactions).select("resident_id", "event_time", F.expr(HUNDREDTHS).alias("value"))
        return blocks.summed_by_window(deals, "resident_id", delay, window).select("resident_id", "window", amount(F.col("value")).alias("total_amount"))
    tx = prepare_transactions(transactions, delay)
    return tx.groupBy("resident_id", F.window("event_time", window)).agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_amount")
    )


def transactions_by_property_type(transactions: DataFrame, dwellings: DataFrame, delay: str = HOUR, window: str = DAY) -> DataFrame:
    pairs = join_dwellings(transactions, dwellings, "property_type", DEALS, delay)
    return pairs.groupBy(F.window("event_time", window), "property_type").agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("transaction_count")
    )


def amount_by_condominium_sliding(
    transactions: DataFrame, dwellings: DataFrame, delay: str = HOUR, length: str = "7 days", slide: str = "1 day"
) -> DataFrame:
    """Transaction value per condominium in windows of ``length`` sliding by ``slide``."""
    pairs = join_dwellings(transactions, dwellings, "condominium_id", HUNDREDTHS, delay)
    return pairs.groupBy("condominium_id", F.window("event_time", length, slide)).agg(
        amount(F.sum("value")).alias("total_amount")
    )


# Sink name -> (metric, measure column, output column order with the window flattened).
SINKS = {
    "transactions_by_condominium": ("condominium", "transaction_count",
                                    ["condominium_id", "window_start", "window_end", "transaction_count"]),
    "amount_by_resident": ("resident", "total_amount",
                           ["resident_id", "window_start", "window_end", "total_amount"]),
    "transactions_by_property_type": ("property_type", "transaction_count",
                                      ["window_start", "window_end", "property_type", "transaction_count"]),
}


def build_metrics(transactions: DataFrame, dwellings: DataFrame, delay: str = HOUR, hourly: str = HOUR) -> dict[str, DataFrame]:
    """The three metrics keyed by sink name."""
    return {
        "transactions_by_condominium": transactions_by_condominium(transactions, dwellings, delay, hourly),
        "amount_by_resident": amount_by_resident(transactions, delay, hourly),
        "transactions_by_property_type": transactions_by_property_type(transactions, dwellings, delay, DAY),
    }
