"""Helpers shared by the plan modules: reading tables, running a streaming
frame to completion into a fresh folder, and shaping outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import config
from ledgerlake.functions.time import flatten_window
from ledgerlake.sources.lake import read_table
from ledgerlake.streaming.runner import await_all
from ledgerlake.streaming.sinks import start_parquet_sink


def table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    return read_table(spark, lake_dir, name)


def run_to_folder(spark: SparkSession, streaming_df: DataFrame, label: str) -> str:
    """Run a streaming frame with a run-until-caught-up trigger into a new
    output folder (with its own checkpoint) and return the folder."""
    root = config.work_dir(spark, label)
    query = start_parquet_sink(streaming_df, f"{root}/out", f"{root}/checkpoint", query_name=None, count_state=False, small_rows=True)
    await_all(spark, [query])
    return f"{root}/out"


def read_result(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def flattened(df: DataFrame, columns: list[str]) -> DataFrame:
    return flatten_window(df).select(*columns)
