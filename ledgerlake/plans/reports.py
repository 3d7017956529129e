"""Reports over curated deals (latest landed version per transaction id) and
current registry versions.

Joins of deals with current dwellings first aggregate the deals per property
and reporting bucket, so a heavily traded property is reduced to one row per
bucket before the shuffle join (``weighted_pairs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.time import event_time, hours_between, month_start, utc_date
from ledgerlake.operators.joins import weighted_pairs
from ledgerlake.operators.ranking import top_k, top_k_per_group
from ledgerlake.operators.sequences import ordered_lag, sessions
from ledgerlake.operators.versions import dedup_transactions
from ledgerlake.operators.windows import closed_windows
from ledgerlake.plans._common import table
from ledgerlake.plans.registry import current_dwellings, current_residents

MONEY_SUM = "decimal(20,2)"


def curated_deals(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dedup_transactions(table(spark, lake_dir, "property_transactions"))


def monthly_volume_by_condominium(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly number and value of curated deals per condominium (through each
    dwelling's current condominium), with the condominium's registered name."""
    deals = curated_deals(spark, lake_dir).where(F.col("transaction_date").isNotNull()).withColumn(
        "month", month_start("transaction_date")
    )
    dw = current_dwellings(spark, lake_dir, ["property_id", "condominium_id"]).select("property_id", "condominium_id")
    vol = weighted_pairs(deals, dw, "property_id", ["month"], ["condominium_id"], fact_sums=["amount"])
    names = table(spark, lake_dir, "condominiums").select("condominium_id", F.col("name").alias("condominium_name"))
    return vol.join(names, "condominium_id", "left").select(
        "condominium_id", "condominium_name", "month",
        F.col("pairs").alias("transactions"), F.col("amount").cast(MONEY_SUM).alias("total_amount"),
    )


def condominium_path_mismatch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per condominium: deals reaching it through the dwelling, through the
    resident, and through both."""
    deals = curated_deals(spark, lake_dir).where(
        F.col("property_id").isNotNull() & F.col("resident_id").isNotNull()
    )
    per_pair = deals.groupBy("property_id", "resident_id").agg(F.count(F.lit(1)).alias("n"))
    dw = current_dwellings(spark, lake_dir, ["condominium_id"]).select("property_id", F.col("condominium_id").alias("P"))
    rs = current_residents(spark, lake_dir, ["condominium_id"]).select("resident_id", F.col("condominium_id").alias("R"))
    paths = per_pair.join(dw, "property_id").join(rs, "resident_id").groupBy("P", "R").agg(F.sum("n").alias("n"))
    both = F.when(F.col("P") == F.col("R"), F.col("n")).otherwise(F.lit(0))
    sides = paths.select(
        F.explode(F.array(
            F.struct(F.col("P").alias("c"), F.col("n").alias("vp"), F.lit(0).cast("long").alias("vr"), both.alias("b")),
            F.struct(F.col("R").alias("c"), F.lit(0).cast("long").alias("vp"), F.col("n").alias("vr"), F.lit(0).cast("long").alias("b")),
        )).alias("s")
    ).select("s.*").where(F.col("c").isNotNull())
    return sides.groupBy(F.col("c").alias("condominium_id")).agg(
        F.sum("vp").alias("via_property"), F.sum("vr").alias("via_resident"), F.sum("b").alias("both")
    )


def top_residents_by_amount_monthly(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` residents with the largest deal value in each month."""
    deals = curated_deals(spark, lake_dir).where(
        F.col("resident_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
    )
    per = deals.groupBy(month_start("transaction_date").alias("month"), "resident_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"), F.count(F.lit(1)).alias("transactions")
    )
    ranked = top_k_per_group(per, ["month"], [F.desc("total_amount"), F.asc("resident_id")], k, ["resident_id"])
    return ranked.select("month", F.col("rank").cast("int"), "resident_id", "total_amount", "transactions")


def _deals_with_condominium(spark: SparkSession, lake_dir: str, deals: DataFrame) -> DataFrame:
    dw = current_dwellings(spark, lake_dir, ["property_id", "condominium_id"]).select("property_id", "condominium_id")
    return deals.join(dw, "property_id", "inner")


def top_condominiums_by_amount(spark: SparkSession, lake_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` condominiums with the largest total deal value."""
    deals = curated_deals(spark, lake_dir).where(F.col("amount").isNotNull())
    dw = current_dwellings(spark, lake_dir, ["property_id", "condominium_id"]).select("property_id", "condominium_id").where(F.col("condominium_id").isNotNull())
    per = weighted_pairs(deals, dw, "property_id", [], ["condominium_id"], fact_sums=["amount"])
    ranked = top_k(per, [F.desc("amount"), F.asc("condominium_id")], k)
    return ranked.select(F.col("rank").cast("int"), "condominium_id",
                         F.col("amount").cast(MONEY_SUM).alias("total_amount"), F.col("pairs").alias("transactions"))


def running_amount_by_condominium(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily and cumulative deal value per condominium.  The running sum scans
    one row per (condominium, day), so its per-key size is bounded by the calendar."""
    deals = curated_deals(spark, lake_dir).where(F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
    dw = current_dwellings(spark, lake_dir, ["property_id", "condominium_id"]).select("property_id", "condominium_id")
    daily = weighted_pairs(deals, dw, "property_id", ["transaction_date"], ["condominium_id"], fact_sums=["amount"])
    w = Window.partitionBy("condominium_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "condominium_id", "transaction_date", F.col("amount").cast(MONEY_SUM).alias("day_amount"),
        F.sum("amount").over(w).cast(MONEY_SUM).alias("cumulative_amount"),
    )


def property_resale_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Time and price change between consecutive deals of each dwelling.

    Deals are ordered per property by date and id; a heavily traded property is
    spread over many tasks by day and id range.
    """
    deals = curated_deals(spark, lake_dir).where(
        F.col("property_id").isNotNull() & F.col("transaction_date").isNotNull()
    ).select("property_id", "transaction_date", "transaction_id", "amount")
    lagged = ordered_lag(deals, "property_id", "transaction_date", "transaction_id",
                         ["transaction_id", "transaction_date", "amount"])
    return lagged.where(F.col("prev_transaction_id").isNotNull()).select(
        "property_id", "transaction_id", F.col("prev_transaction_id").alias("previous_transaction_id"),
        F.datediff("transaction_date", "prev_transaction_date").cast("int").alias("days_between"),
        (F.col("amount") - F.col("prev_amount")).cast("decimal(11,2)").alias("amount_change"),
    )


def resident_activity_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per resident: first and last deal date, number of deals, total value and
    whether the resident is registered."""
    deals = curated_deals(spark, lake_dir).where(F.col("resident_id").isNotNull())
    per = deals.groupBy("resident_id").agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
    )
    known = table(spark, lake_dir, "residents").where(F.col("resident_id").isNotNull()).groupBy("resident_id").agg(
        F.lit(True).alias("_reg"))
    return per.join(known, "resident_id", "left").select(
        "resident_id", "first_date", "last_date", "transactions", "total_amount",
        F.coalesce("_reg", F.lit(False)).alias("registered"),
    )


def amount_to_value_ratio(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each curated deal's amount against its dwelling's current appraised value."""
    deals = curated_deals(spark, lake_dir).select("transaction_id", "property_id", "amount")
    dw = current_dwellings(spark, lake_dir, ["property_id", "property_value"]).select("property_id", "property_value")
    j = deals.join(dw, "property_id", "inner")
    ratio = F.when(F.col("property_value") != 0, F.col("amount").cast("double") / F.col("property_value").cast("double"))
    return j.select("transaction_id", "property_id", "amount", "property_value", ratio.alias("ratio"))


def daily_distinct_residents_by_condominium(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct residents and deals per condominium per day."""
    deals = curated_deals(spark, lake_dir).where(F.col("transaction_date").isNotNull() & F.col("resident_id").isNotNull())
    # Per (property, day, resident) first: the exact distinct count only needs
    # the set of residents, so repeated deals collapse before the join.
    per = deals.groupBy("property_id", "transaction_date", "resident_id").agg(F.count(F.lit(1)).alias("_n"))
    j = _deals_with_condominium(spark, lake_dir, per)
    return j.groupBy("condominium_id", "transaction_date").agg(
        F.countDistinct("resident_id").alias("distinct_residents"), F.sum("_n").alias("transactions")
    )


def landing_lag_stats(spark: SparkSession, lake_dir: str, late_hours: float = 48.0) -> DataFrame:
    """Lag from business date to landing, per UTC landing day."""
    tx = table(spark, lake_dir, "property_transactions").where(F.col("transaction_date").isNotNull())
    lag = hours_between("landed_at", event_time("transaction_date"))
    return tx.select(utc_date("landed_at").alias("landed_date"), lag.alias("lag")).groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag").alias("max_lag_hours"), F.avg("lag").alias("mean_lag_hours"),
        F.count(F.when(F.col("lag") > late_hours, 1)).alias("late_rows"),
    )


def resident_activity_sessions(spark: SparkSession, lake_dir: str, gap_days: int = 7) -> DataFrame:
    """Each resident's deals grouped into sessions separated by more than
    ``gap_days``; only sessions closed by the 1-hour watermark are reported."""
    deals = curated_deals(spark, lake_dir).where(F.col("resident_id").isNotNull() & F.col("transaction_date").isNotNull())
    timed = deals.withColumn("event_time", event_time("transaction_date"))
    s = sessions(timed, "resident_id", "event_time", gap_days * 86400, sums=["amount"])
    s = s.withColumnRenamed("session_end", "window_end")
    closed = closed_windows(s, timed).withColumnRenamed("window_end", "session_end")
    return closed.select("resident_id", "session_start", "session_end", F.col("events").alias("transactions"),
                         F.col("amount").cast(MONEY_SUM).alias("total_amount"))
