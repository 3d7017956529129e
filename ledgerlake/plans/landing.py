"""Landing sources in the raw zone as Parquet, and raw-zone diagnostics.

Layout of a lake root::

    <root>/raw/api_data                 decoded ticket objects
    <root>/raw/csv_data                 typed fee charges
    <root>/raw/db_data/<table>          registry and transaction snapshots
    <root>/processed/<sink>             streamed metric results
    <root>/processed/checkpoints/<sink> their checkpoints

Every landing appends: running it again lands the same rows again.  Each
dataset is written by its own job and a failure is recorded in its status row
without stopping the others.  Row counts are observed while writing (no second
pass over the data).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.plans._common import table
from ledgerlake.sources import fee_folder
from ledgerlake.sources.api import decoded_tickets

REGISTRY_TABLES = ["condominiums", "residents", "dwellings", "property_transactions"]
STATUS_SCHEMA = "dataset string, status string, rows_written bigint, error string"


def append_parquet(df: DataFrame, path: str) -> int:
    """Append ``df`` to the Parquet folder ``path`` (created when missing) and
    return the number of rows written, counted during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get["rows"])


def _land_one(name: str, build, path: str) -> tuple:
    try:
        df = build() if callable(build) else build
        return name, "landed", append_parquet(df, path), None
    except Exception as e:  # isolate the failure, report it
        return name, "failed", 0, f"{type(e).__name__}: {str(e).splitlines()[0][:500]}"


def land_each(datasets: dict, paths: dict, parallelism: int = 4) -> list[tuple]:
    """Append each frame to its folder; returns (name, status, rows, error)
    per dataset, in the order given.

    ``datasets`` values may be callables building the frame, so a failure
    while building is isolated too.  Up to ``parallelism`` landings are
    submitted at once (Spark runs jobs from several threads concurrently), so
    small datasets do not leave the cluster idle while one of them writes.
    """
    names = list(datasets)
    if parallelism <= 1 or len(names) <= 1:
        return [_land_one(n, datasets[n], paths[n]) for n in names]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(names))) as pool:
        futures = [pool.submit(_land_one, n, datasets[n], paths[n]) for n in names]
        return [f.result() for f in futures]


@dataclass
class Sources:
    """Where the ingest reads from: a folder of raw tables (``<name>.parquet``)
    holding the API responses, the fee file lines and the registry tables."""

    tables_dir: str


def raw_paths(lake_root: str) -> dict:
    raw = f"{lake_root.rstrip('/')}/raw"
    paths = {"api_data": f"{raw}/api_data", "csv_data": f"{raw}/csv_data"}
    paths.update({t: f"{raw}/db_data/{t}" for t in REGISTRY_TABLES})
    return paths


def ingest(spark: SparkSession, sources: Sources, lake_root: str) -> DataFrame:
    """Land the ticket API responses, the fee CSV folder and the four registry
    tables under ``lake_root``; one status row per dataset."""
    src = sources.tables_dir
    datasets = {
        "api_data": lambda: decoded_tickets(table(spark, src, "api_responses")).select(
            "response_id", "id", "owner", "label", "done", "notes"),
        "csv_data": lambda: fee_folder.typed_charges(table(spark, src, "fee_file_lines")).select(
            "file_name", *fee_folder.FEE_COLUMNS),
    }
    for t in REGISTRY_TABLES:
        datasets[t] = (lambda name: (lambda: table(spark, src, name)))(t)
    rows = land_each(datasets, raw_paths(lake_root))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def ingest_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the ingest from the tables in ``lake_dir`` into a fresh lake root."""
    return ingest(spark, Sources(lake_dir), config.work_dir(spark, "ingest_job"))


def registry_tables_landing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Snapshot-extract the four registry tables into their raw folders."""
    paths = raw_paths(config.work_dir(spark, "registry_tables_landing"))
    rows = land_each({t: (lambda name: (lambda: table(spark, lake_dir, name)))(t) for t in REGISTRY_TABLES}, paths)
    return spark.createDataFrame(
        [(name, n, status == "landed") for name, status, n, _ in rows], "table_name string, rows_written bigint, landed boolean"
    )


def append_landing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Append the transactions twice to a new folder and read the folder back:
    both copies are kept."""
    path = f"{config.work_dir(spark, 'append_landing')}/property_transactions"
    tx = table(spark, lake_dir, "property_transactions")
    append_parquet(tx, path)
    append_parquet(tx, path)
    return spark.read.parquet(path)


def raw_zone_schema(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stored schema of each raw registry table, one row per column, to declare
    the streaming readers.  Reads only Parquet footers."""
    rows = []
    for t in REGISTRY_TABLES:
        schema = spark.read.parquet(f"{lake_dir.rstrip('/')}/{t}.parquet").schema
        for i, f in enumerate(schema.fields, start=1):
            rows.append((t, i, f.name, f.dataType.simpleString(), True))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


def duplication_stats(df: DataFrame, name: str) -> DataFrame:
    """Total rows, distinct whole rows, distinct first-column keys, exact
    repeats and keys carried by two or more distinct rows."""
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).alias("distinct_rows"),
        F.count(F.col(key)).alias("distinct_keys"),
        F.count(F.when(F.col("_variants") >= 2, F.col(key))).alias("conflicting_keys"),
    ).select("table_name", "total_rows", "distinct_rows", "distinct_keys",
             (F.col("total_rows") - F.col("distinct_rows")).alias("exact_repeats"), "conflicting_keys")


def ingest_duplication_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How much re-loading and double delivery duplicated each raw table."""
    parts = [duplication_stats(table(spark, lake_dir, t), t) for t in REGISTRY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
