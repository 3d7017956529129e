"""Ingest of a growing fee folder that lands every file once.

``csv_data`` below the ingest's root holds the typed charges, one part per load, and
``files`` the lasting record of the files dealt with.  A load counts once its files are
in the record, so a run that breaks off leaves nothing behind that readers see.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.operators.merge import read_if_present
from ledgerlake.sources import fee_folder


def land_new_files(lines: DataFrame, root: str, run: int) -> None:
    """Land the charges of the ``.csv`` files that no earlier run has dealt with.

    ``lines`` is the folder as it is now.  A file whose header does not name the
    expected columns is recorded as rejected and lands nothing.
    """
    spark = lines.sparkSession
    config.checkpoint_root(spark)
    files = fee_folder.csv_lines(lines).select("file_name").distinct()
    done = read_if_present(spark, f"{root}/files")
    if done is not None:
        files = files.join(done.select("file_name"), "file_name", "left_anti")
    accepted = F.coalesce(F.col("verdict").isin("ok", "reordered"), F.lit(False))
    load = uuid4().hex
    new = files.join(fee_folder.headers(lines).select("file_name", "verdict"), "file_name", "left").select(
        "file_name", F.lit(run).alias("run"), F.when(accepted, "landed").otherwise("rejected").alias("status"),
        F.lit(load).alias("load")).checkpoint()
    if new.isEmpty():
        return
    fresh = lines.join(new.where("status = 'landed'").select("file_name"), "file_name", "left_semi")
    fee_folder.typed_charges(fresh).drop("line_number").write.parquet(f"{root}/csv_data/load={load}")
    new.write.mode("append").parquet(f"{root}/files")


def landed_charges(spark: SparkSession, root: str) -> DataFrame:
    """All charges that have landed below ``root``."""
    charges = spark.read.option("basePath", f"{root}/csv_data").parquet(f"{root}/csv_data")
    loads = spark.read.parquet(f"{root}/files").select("load").distinct()
    return charges.join(loads, "load", "left_semi").drop("load")


def file_report(spark: SparkSession, root: str) -> DataFrame:
    """Every file dealt with: in which run, whether it landed, its rows and their sum."""
    sums = landed_charges(spark, root).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_landed"), F.sum("amount").cast("decimal(20,2)").alias("amount_total"))
    return spark.read.parquet(f"{root}/files").join(sums, "file_name", "left").select(
        "file_name", "run", "status", F.coalesce("rows_landed", F.lit(0)).cast("long").alias("rows_landed"), "amount_total")
