"""Change feed of the registries, snapshot against snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans._common import table


def snapshot_changes(rows: DataFrame, key: str, time: str = "extracted_at") -> DataFrame:
    """What each snapshot of ``rows`` added, removed or changed against the one before.

    A snapshot is all rows of one ``time``; repeated rows count once.  Every row is put forward
    twice, as the newer version in its own snapshot and as the older one in the next, so one
    aggregation by snapshot and key compares all snapshots of any history.  Returns
    ``snapshot``, ``id``, ``change`` and ``changed_columns`` (null unless changed).
    """
    attributes = [c for c in rows.columns if c not in (key, time)]
    # One row per load: bounded by the calendar.
    following = rows.select(F.col(time).alias("_time")).distinct().withColumn("_next", F.lead("_time").over(Window.orderBy("_time")))
    version = F.struct(*attributes)
    sides = rows.select(F.col(time).alias("_time"), F.col(key).alias("id"), version.alias("version")).join(following, "_time").select(
        "id", F.explode(F.array(F.struct(F.col("_time").alias("snapshot"), F.lit(True).alias("newer")),
                                F.struct(F.col("_next").alias("snapshot"), F.lit(False).alias("newer")))).alias("side"), "version")
    pairs = sides.where("side.snapshot is not null").groupBy(F.col("side.snapshot").alias("snapshot"), "id").agg(
        F.max(F.when(F.col("side.newer"), F.col("version"))).alias("new"), F.max(F.when(~F.col("side.newer"), F.col("version"))).alias("old"))
    differing = F.filter(F.array(*(F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in attributes)), lambda c: c.isNotNull())
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    found = pairs.withColumn("changed_columns", F.when(both, differing)).where("changed_columns is null or size(changed_columns) > 0")
    change = F.when(both, "changed").when(F.col("old").isNull(), "added").otherwise("removed")
    return found.select("snapshot", "id", change.alias("change"), "changed_columns")


def registry_snapshot_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What each weekly load of residents and dwellings added, changed or removed."""
    feeds = [snapshot_changes(table(spark, lake_dir, name), key).select(F.lit(name).alias("table_name"), "*")
             for name, key in (("residents", "resident_id"), ("dwellings", "property_id"))]
    return feeds[0].union(feeds[1])
