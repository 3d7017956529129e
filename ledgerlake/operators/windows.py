"""Event-time windows shared by batch and streaming plans.

Streaming queries in append mode write a window once the watermark (latest
event time minus the delay) reaches its end.  ``closed_windows`` applies the
same rule to a batch result, which is how batch recomputations are compared
with streamed outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.time import event_time


def with_event_time(df: DataFrame, date_col: str = "transaction_date", as_col: str = "event_time") -> DataFrame:
    return df.withColumn(as_col, event_time(date_col))


def latest_event_time(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One-row frame with the latest event time ``M``."""
    return df.agg(F.max(time_col).alias("_max_event_time"))


def closed_windows(result: DataFrame, events: DataFrame, delay_seconds: int = 3600, time_col: str = "event_time") -> DataFrame:
    """Keep windows with ``window_end <= M - delay``, M being the latest event
    time of ``events``; the one-row bound is broadcast, not collected."""
    bound = latest_event_time(events, time_col).select(
        (F.col("_max_event_time") - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("_watermark")
    )
    return result.join(F.broadcast(bound), F.col("window_end") <= F.col("_watermark"), "inner").drop("_watermark")
