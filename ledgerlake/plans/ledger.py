"""A ledger of deal totals that takes corrections back.

Each load of deals is turned into signed changes: minus what a deal counted for before, plus
what it counts for now.  Below the ledger's root, ``deals-*`` holds the winning version of every
deal, ``totals-*`` every resident's total, ``changes`` the log, and ``loads`` the lasting record
of applied loads, which is written last: a run that breaks off leaves nothing that counts.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.functions.time import utc_date
from ledgerlake.operators.merge import content_checksum, read_if_present
from ledgerlake.operators.versions import latest_per_key, transaction_order
from ledgerlake.plans._common import table

MONEY_SUM = "decimal(20,2)"


def post_loads(transactions: DataFrame, root: str) -> None:
    """Post the loads of ``transactions`` (one per UTC day of ``landed_at``) that the ledger at
    ``root`` doesn't know yet, oldest first.

    A load is known by its day and a checksum of its rows that doesn't depend on their order.
    Within a load the latest version of a deal wins, and a later load replaces it.  A day that
    comes again with other rows is posted again; versions older than the ones in the ledger
    change nothing.
    """
    spark = transactions.sparkSession
    dated = transactions.withColumn("load_date", utc_date("landed_at"))
    loads = dated.groupBy("load_date").agg(content_checksum(*transactions.columns).alias("content"))
    known, run = read_if_present(spark, f"{root}/loads"), uuid4().hex
    new = loads
    if known is not None:
        new = new.join(known.select("load_date", "content"), ["load_date", "content"], "left_anti")
    new = new.checkpoint()
    if new.isEmpty():
        return
    state = None if known is None else known.agg(F.max_by("run", "posted_at")).first()[0]

    value = [F.col("resident_id"), F.coalesce("amount", F.lit(0)).cast("decimal(10,2)").alias("amount")]
    rows = latest_per_key(dated.join(new.select("load_date"), "load_date"), ["transaction_id", "load_date"], transaction_order())
    versions = rows.select("transaction_id", "load_date", F.struct("landed_at", F.struct(*value).alias("value")).alias("version"))
    if state:
        stored = spark.read.parquet(f"{root}/deals-{state}")
        versions = versions.union(stored.select("transaction_id", F.lit(None).cast("date"), "version"))
    # Null comes first: what the ledger holds stands before every new load.  A deal has few versions.
    so_far = Window.partitionBy("transaction_id").orderBy("load_date")
    winner = F.max_by("version", F.struct("version.landed_at", F.coalesce("load_date", F.lit("0001-01-01").cast("date")))).over(so_far)
    moves = versions.withColumn("now", winner).withColumn("before", F.lag("now").over(so_far))
    latest = moves.groupBy("transaction_id").agg(F.max_by("now", F.coalesce("load_date", F.lit("0001-01-01").cast("date"))).alias("version"))
    latest.write.parquet(f"{root}/deals-{run}")

    signed = moves.where("load_date is not null").select("load_date", F.explode(F.array(
        F.struct(F.col("now.value.resident_id").alias("resident_id"), F.col("now.value.amount").alias("amount")),
        F.struct(F.col("before.value.resident_id").alias("resident_id"), (-F.col("before.value.amount")).alias("amount")))).alias("x"))
    changes = signed.where("x.resident_id is not null").groupBy(F.col("x.resident_id").alias("resident_id"), "load_date").agg(
        F.sum("x.amount").cast(MONEY_SUM).alias("change")).where("change != 0")
    totals = spark.createDataFrame([], f"resident_id long, total {MONEY_SUM}") if not state else spark.read.parquet(f"{root}/totals-{state}")
    by_load = Window.partitionBy("resident_id").orderBy("load_date")  # at most one row per load
    posted = changes.join(totals, "resident_id", "left").select("resident_id", "load_date", "change", (
        F.coalesce("total", F.lit(0)) + F.sum("change").over(by_load)).cast(MONEY_SUM).alias("total"))
    posted.write.parquet(f"{root}/changes/run={run}")
    fresh = spark.read.schema(posted.schema).parquet(f"{root}/changes/run={run}")
    totals.withColumn("load_date", F.lit(None).cast("date")).unionByName(fresh.drop("change")).groupBy("resident_id").agg(
        F.max_by("total", F.coalesce("load_date", F.lit("0001-01-01").cast("date"))).alias("total")).write.parquet(f"{root}/totals-{run}")
    new.select("load_date", "content", F.lit(run).alias("run"), F.current_timestamp().alias("posted_at")).write.mode("append").parquet(f"{root}/loads")


def ledger_changes(spark: SparkSession, root: str) -> DataFrame:
    """All posted changes: ``resident_id``, ``load_date``, ``change`` and the ``total`` after it."""
    runs = spark.read.parquet(f"{root}/loads").select("run").distinct()
    return spark.read.option("basePath", f"{root}/changes").parquet(f"{root}/changes").join(runs, "run", "left_semi").select(
        "resident_id", "load_date", "change", "total")


def resident_amount_ledger(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every change of a resident's deal total, load by load."""
    root = config.work_dir(spark, "resident_amount_ledger")
    deals = table(spark, lake_dir, "property_transactions")
    post_loads(deals, root)
    return ledger_changes(spark, root)
