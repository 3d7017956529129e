"""Approximate analytics that stay cheap at any size: mergeable distinct-count
sketches, approximate quantiles, heavy hitters and reproducible samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.functions.time import month_start
from ledgerlake.operators.sketches import counted_summary, sample_rows
from ledgerlake.plans._common import table
from ledgerlake.plans.registry import current_dwellings
from ledgerlake.plans.reports import curated_deals


def approx_distinct_residents_by_condominium(spark: SparkSession, lake_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct residents per condominium and month.

    Deals are summarised per (property, month) into HyperLogLog sketches and
    row counts before the join with current dwellings; the sketches of all
    properties of a condominium are then merged.  Only sketches travel through
    the join, so a heavily traded property costs one sketch per month, and the
    per-(property, month) sketches can be kept and merged incrementally.
    ``lg_k = 14`` gives a relative standard error of about 0.8 %.
    """
    tx = table(spark, lake_dir, "property_transactions").where(
        F.col("transaction_date").isNotNull() & F.col("resident_id").isNotNull() & F.col("property_id").isNotNull()
    )
    per_prop = tx.groupBy("property_id", month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_rows"), F.hll_sketch_agg("resident_id", lg_k).alias("_sketch")
    )
    dw = current_dwellings(spark, lake_dir, ["property_id", "condominium_id"]).select("property_id", "condominium_id")
    joined = per_prop.join(dw, "property_id", "inner")
    return joined.groupBy("condominium_id", "month").agg(
        F.sum("_rows").alias("exact_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("distinct_residents"),
    )


def amount_quantiles_by_property_type(spark: SparkSession, lake_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of curated deal amounts per
    normalised property type (rank error at most ``n / accuracy``)."""
    deals = curated_deals(spark, lake_dir).where(F.col("amount").isNotNull()).select("property_id", "amount")
    dw = current_dwellings(spark, lake_dir, ["property_id", "type_norm"]).select("property_id", "type_norm")
    j = deals.join(dw, "property_id", "inner")
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = j.groupBy("type_norm").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("type_norm", "n", *[F.col("_q")[i].cast("decimal(10,2)").alias(name)
                                          for i, name in enumerate(["p25", "p50", "p75", "p99"])])


def heavy_hitter_residents(spark: SparkSession, lake_dir: str, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Residents on at least ``support`` of all landed rows (repeats included),
    found with bounded-memory Misra-Gries summaries.

    Estimates undercount by at most ``error * N``; every resident whose
    estimate reaches ``(support - error) * N`` is reported, so none above the
    support is missed and none below ``support - 2 * error`` is reported.
    """
    k = int(1 / error)
    tx = table(spark, lake_dir, "property_transactions").select("resident_id")
    config.checkpoint_root(spark)
    s = counted_summary(tx, "resident_id", k).checkpoint()  # the table is read once
    total = s.where("item is null").first()
    n = total["count"] if total else 0
    hits = s.where(F.col("item").isNotNull() & (F.col("count") >= F.lit((support - error) * n)))
    return hits.select(F.col("item").alias("resident_id"), F.col("count").alias("estimated_count"),
                       (F.col("count") / F.lit(float(n or 1))).alias("share"))


def transaction_sample(spark: SparkSession, lake_dir: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible Bernoulli sample of landed transactions."""
    return sample_rows(table(spark, lake_dir, "property_transactions"), fraction, seed)
