"""Landing-order replay: what a stream that receives rows in landing order
drops as late, computed as a batch job.

Rows arrive in batches, one per UTC day of their landing time.  Before batch
``d`` the watermark is the latest event time of all earlier batches minus the
delay.  The per-day table of watermarks has one row per landing day, so it is
bounded by the calendar, not by the data, and joins cheaply with the rows.
Everything else is a plain distributed filter, so a whole history can be
replayed at once instead of running one micro-batch per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def watermarks_by_day(batches: DataFrame, day_col: str, time_col: str, delay_seconds: int, all_days: DataFrame | None = None) -> DataFrame:
    """``(day, watermark)``: the watermark in force before each batch day.

    ``batches`` carries the event times (with their batch day); ``all_days``
    optionally adds days that hold no event times (for example days on which
    only dimension rows land).
    """
    per_day = batches.groupBy(day_col).agg(F.max(time_col).alias("_day_max"))
    if all_days is not None:
        per_day = per_day.unionByName(all_days.select(day_col).distinct().withColumn("_day_max", F.lit(None).cast("timestamp")))
        per_day = per_day.groupBy(day_col).agg(F.max("_day_max").alias("_day_max"))
    # One row per calendar day: a single ordered window is cheap here.
    earlier = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, -1)
    wm = F.max("_day_max").over(earlier) - F.make_dt_interval(secs=F.lit(delay_seconds))
    return per_day.select(day_col, wm.alias("watermark"))


def with_watermark_at_arrival(rows: DataFrame, day_col: str, watermarks: DataFrame) -> DataFrame:
    return rows.join(watermarks, day_col, "left")

