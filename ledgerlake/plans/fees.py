"""Condominium fee charges from the fee export folder: header checks, typed
landing, quarantine of malformed lines, deduplication and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.functions.delimited import split_fields, unquote
from ledgerlake.functions.time import month_start
from ledgerlake.operators.joins import weighted_pairs
from ledgerlake.plans._common import table
from ledgerlake.plans.registry import current_dwellings
from ledgerlake.sources import fee_folder

CHARGE_COLS = ["charge_id", "property_id", "due_date", "amount", "payer", "status"]
PAID = ["paid", "pago"]
SETTLED = ["paid", "pago", "cancelled"]


def _lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    return table(spark, lake_dir, "fee_file_lines")


def fee_csv_header_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Header verdict and data-line count of every ``.csv`` file."""
    lines = _lines(spark, lake_dir)
    counts = fee_folder.data_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    files = fee_folder.csv_lines(lines).select("file_name").distinct()
    h = fee_folder.headers(lines).select("file_name", "header", "verdict")
    return files.join(h, "file_name", "left").join(counts, "file_name", "left").select(
        "file_name", "header", F.coalesce("verdict", F.lit("invalid")).alias("verdict"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
    )


def fee_csv_landing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Append every charge line of the fee folder, typed, to a raw csv_data
    folder and return the landed rows."""
    charges = fee_folder.typed_charges(_lines(spark, lake_dir)).select("file_name", *CHARGE_COLS)
    path = f"{config.work_dir(spark, 'fee_csv_landing')}/csv_data"
    charges.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def fee_charges_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Lines failing typing, with the first failing check; accepted and
    quarantined lines are written to separate folders in one pass."""
    checked = fee_folder.checked_charges(_lines(spark, lake_dir)).withColumn(
        "zone", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    )
    root = config.work_dir(spark, "fee_charges_quarantine")
    checked.write.partitionBy("zone").parquet(root)
    return spark.read.parquet(root).where(F.col("zone") == "quarantine").select(
        "file_name", "line_number", "line", "reason"
    )


def dedup_charges(lines: DataFrame) -> DataFrame:
    """One row per charge id: the occurrence with the smallest (file, line);
    ``copies`` counts its data lines."""
    typed = fee_folder.typed_charges(lines).where(F.col("charge_id").isNotNull())
    # min_by keeps one candidate per charge in each map task before the shuffle.
    agg = typed.groupBy("charge_id").agg(
        F.min_by(F.struct(*[c for c in CHARGE_COLS if c != "charge_id"]), F.struct("file_name", "line_number")).alias("_row"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select("charge_id", *[F.col(f"_row.{c}").alias(c) for c in CHARGE_COLS if c != "charge_id"], "copies")


def fee_charges_dedup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per fee charge after removing repeated exports."""
    return dedup_charges(_lines(spark, lake_dir))


def _status_norm():
    return F.lower(F.trim(F.col("status")))


def fee_totals_by_condominium_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Fees billed and paid per condominium and due month (through each
    dwelling's current condominium)."""
    charges = dedup_charges(_lines(spark, lake_dir)).where(F.col("due_date").isNotNull()).select(
        "property_id", month_start("due_date").alias("due_month"), "amount",
        F.when(_status_norm().isin(*PAID), F.col("amount")).alias("paid"),
        F.when(_status_norm().isin(*PAID), F.lit(1)).otherwise(F.lit(0)).alias("_is_paid"),
    )
    dw = current_dwellings(spark, lake_dir, ["property_id", "condominium_id"]).select("property_id", "condominium_id")
    per = weighted_pairs(charges, dw, "property_id", ["due_month"], ["condominium_id"], fact_sums=["amount", "paid"])
    return per.select(
        "condominium_id", "due_month", F.col("pairs").alias("charges"),
        F.col("amount").cast("decimal(20,2)").alias("billed"),
        F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(20,2)").alias("paid_amount"),
    )


def overdue_fees_by_property(spark: SparkSession, lake_dir: str, as_of: str = "2024-08-01") -> DataFrame:
    """Open fee debt per dwelling: unpaid, uncancelled charges due before ``as_of``."""
    charges = dedup_charges(_lines(spark, lake_dir)).where(F.col("property_id").isNotNull())
    unpaid = _status_norm().isNull() | ~_status_norm().isin(*SETTLED)
    overdue = charges.where(unpaid & (F.col("due_date") < F.lit(as_of).cast("date")))
    return overdue.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("overdue_charges"),
        F.sum("amount").cast("decimal(20,2)").alias("overdue_amount"),
        F.min("due_date").alias("oldest_due_date"),
    )



def fee_folder_type_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each column's type per fee file and over the whole folder, so that files whose values
    don't fit are known before files are combined."""
    lines = _lines(spark, lake_dir)
    heads = fee_folder.headers(lines).select("file_name", F.split("header", ";", -1).alias("names"))
    fields = F.transform(split_fields("line"), unquote)
    values = fee_folder.data_lines(lines).join(heads, "file_name").select(
        "file_name", F.explode(F.arrays_zip("names", fields.alias("fields"))).alias("x")).select(
        "file_name", F.col("x.names").alias("column_name"), F.col("x.fields").alias("v")).where("column_name is not null and v is not null")
    kinds = {
        "integers": F.col("v").rlike(r"^[+-]?[0-9]+$") & F.col("v").try_cast("long").isNotNull(),
        "decimals": F.col("v").rlike(r"^[+-]?[0-9]+([.][0-9]+)?$"),
        "dates": F.col("v").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date("v", "yyyy-MM-dd").isNotNull(),
    }
    kind = F.lit("texts")
    for name, fits in reversed(kinds.items()):
        kind = F.when(fits, name).otherwise(kind)
    names = [*kinds, "texts"]
    counts = values.withColumn("kind", kind).groupBy("file_name", "column_name").agg(
        *(F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in names))
    columns = heads.select("file_name", F.explode(F.array_distinct("names")).alias("column_name"))
    per_file = columns.join(counts, ["file_name", "column_name"], "left").fillna(0, names)
    folder = per_file.groupBy("column_name").agg(*(F.sum(k).alias(k) for k in names))
    return per_file.withColumn("file_type", _narrowest()).join(
        folder.select("column_name", _narrowest().alias("folder_type")), "column_name").select(
        "file_name", "column_name", *names, "file_type", "folder_type")


def _narrowest() -> Column:
    return F.expr("""case when integers + decimals + dates + texts = 0 then null when decimals + dates + texts = 0 then 'bigint'
        when dates + texts = 0 then 'double' when integers + decimals + texts = 0 then 'date' else 'string' end""")
