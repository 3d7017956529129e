"""Curated transactions: deduplication, incremental merge, validation against
the registries and the month-partitioned curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config, schemas
from ledgerlake.functions.time import month_start, utc_date
from ledgerlake.operators import merge
from ledgerlake.operators.versions import dedup_transactions, transaction_order
from ledgerlake.plans._common import table

TX_COLS = [f.name for f in schemas.TRANSACTIONS.fields]


def transaction_dedup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per transaction id: the latest landed version wins over re-sends
    and corrections; ``versions`` counts the rows seen for the id."""
    return dedup_transactions(table(spark, lake_dir, "property_transactions"), versions_as="versions")


def merge_transaction_loads(spark: SparkSession, transactions: DataFrame, table_root: str) -> int:
    """Apply the landing loads of ``transactions`` (one per UTC day of
    ``landed_at``) to the curated table at ``table_root``; loads already in the
    table's log are skipped, unless their rows have changed since: then the day is merged
    again, which changes nothing for its earlier rows.  Returns the table version."""
    days = transactions.groupBy(utc_date("landed_at").cast("string").alias("d")).agg(merge.content_checksum(*transactions.columns).alias("content"))
    # One id per landing day and content: bounded by the calendar, not by the data.
    loads = {f"{r.d}:{r.content}": r.d for r in days.where("d is not null").collect()}
    new = merge.new_loads(spark, table_root, sorted(loads))
    if not new:
        return merge.current_version(spark, table_root)
    rows = transactions.where(utc_date("landed_at").cast("string").isin([loads[i] for i in new]))
    return merge.upsert_loads(spark, table_root, rows, new, "transaction_id", transaction_order(), "landed_at")


def transaction_upsert_merge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge the landing loads into a persistent curated table keyed by
    transaction id (later loads replace earlier versions; loads already merged
    are skipped) and return the table."""
    root = config.work_dir(spark, "transaction_upsert_merge")
    merge_transaction_loads(spark, table(spark, lake_dir, "property_transactions"), root)
    return merge.read_current(spark, root, schemas.TRANSACTIONS)


def _known_ids(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.lit(True).alias(flag))


def validate_transactions(transactions: DataFrame, dwellings: DataFrame, residents: DataFrame) -> DataFrame:
    """Every transaction row with ``valid`` and the list of failed checks.

    Only the distinct ids are held in memory, so a much-used id costs its task no more than others."""
    tx = (
        transactions.join(_known_ids(dwellings, "property_id", "_kp").hint("shuffle_hash"), "property_id", "left")
        .join(_known_ids(residents, "resident_id", "_kr").hint("shuffle_hash"), "resident_id", "left")
    )
    checks = [
        (F.col("property_id").isNull(), "null_property_id"),
        (F.col("resident_id").isNull(), "null_resident_id"),
        (F.col("transaction_date").isNull(), "null_transaction_date"),
        (F.col("amount").isNull(), "null_amount"),
        (F.col("property_id").isNotNull() & F.col("_kp").isNull(), "unknown_property"),
        (F.col("resident_id").isNotNull() & F.col("_kr").isNull(), "unknown_resident"),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in checks]), lambda x: x.isNotNull())
    return tx.select(*TX_COLS, (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def transaction_validation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Validate landed transactions; clean rows go to the curated folder and the
    rest to a quarantine folder with their reasons.  Returns both folders' rows."""
    config.tune(spark)
    checked = validate_transactions(
        table(spark, lake_dir, "property_transactions"),
        table(spark, lake_dir, "dwellings"),
        table(spark, lake_dir, "residents"),
    )
    root = config.work_dir(spark, "transaction_validation")
    # One pass writes both zones: valid=true is the curated folder and
    # valid=false the quarantine folder.
    checked.write.partitionBy("valid").parquet(f"{root}/checked")
    return spark.read.parquet(f"{root}/checked").select(*TX_COLS, F.col("valid").cast("boolean"), "reasons")


def orphan_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Curated deals whose property or resident is absent from the registries."""
    deals = dedup_transactions(table(spark, lake_dir, "property_transactions"))
    flagged = deals.join(_known_ids(table(spark, lake_dir, "dwellings"), "property_id", "_kp"), "property_id", "left").join(
        _known_ids(table(spark, lake_dir, "residents"), "resident_id", "_kr"), "resident_id", "left"
    )
    no_p = F.col("property_id").isNotNull() & F.col("_kp").isNull()
    no_r = F.col("resident_id").isNotNull() & F.col("_kr").isNull()
    missing = F.when(no_p & no_r, "both").when(no_p, "property").when(no_r, "resident")
    return flagged.where(no_p | no_r).select("transaction_id", "property_id", "resident_id", missing.alias("missing"))


def write_curated_by_month(curated: DataFrame, path: str) -> None:
    """Write curated deals partitioned by month, replacing only the months
    present in ``curated``.  The rebalance hint lets adaptive execution size
    output files (splitting a heavy month, merging light ones) instead of one
    file per shuffle task."""
    (
        curated.hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def curated_transactions_by_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Deduplicated deals written as a month-partitioned curated table; returns its contents."""
    deals = dedup_transactions(table(spark, lake_dir, "property_transactions"))
    curated = deals.withColumn("month", month_start("transaction_date"))
    path = f"{config.work_dir(spark, 'curated_transactions_by_month')}/transactions"
    write_curated_by_month(curated, path)
    return spark.read.parquet(path).select(*TX_COLS, F.col("month").cast("date"))


def transaction_corrections(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Deals re-sent with a changed amount: per transaction id whose versions
    carry two or more different amounts (a missing amount counts as a value),
    the first landed amount, the amount of the version that wins curation and
    their difference.  The first version is the earliest landed one (ties: the
    smallest amount, nulls last).  One aggregation per id; a deal's versions
    are few, so the set of amounts per id stays small."""
    tx = table(spark, lake_dir, "property_transactions")
    first_order = F.struct(F.col("landed_at"), F.col("amount").isNull(), F.col("amount"))
    final_order = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(transaction_order())])
    version = F.struct("amount", "landed_at")
    per = tx.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.size(F.collect_set(F.struct("amount"))).alias("distinct_amounts"),
        F.min_by(version, first_order).alias("_first"),
        F.max_by(version, final_order).alias("_final"),
    )
    return per.where(F.col("distinct_amounts") >= 2).select(
        "transaction_id", "versions", F.col("distinct_amounts").cast("long"),
        F.col("_first.amount").alias("first_amount"), F.col("_final.amount").alias("final_amount"),
        (F.col("_final.amount") - F.col("_first.amount")).cast("decimal(11,2)").alias("amount_change"),
        F.col("_first.landed_at").alias("first_landed_at"), F.col("_final.landed_at").alias("final_landed_at"),
    )
