"""Batch and streaming readers for raw-zone tables.

A lake folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Batch reads let Catalyst push
filters and column selections into the scan.  Streaming reads always use a
declared schema so a query can start before any file exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schemas


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def stream_path(lake_dir: str, name: str) -> str:
    """The table's path as a pattern that fits it alone: streams read patterns of
    files and of folders, but no plain path of a single file."""
    return f"{table_path(lake_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table, with its declared column types."""
    df = spark.read.parquet(table_path(lake_dir, name))
    declared = schemas.RAW_TABLES.get(name)
    if declared is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def stream_files(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a folder: existing files first, then new
    arrivals, each file exactly once (offsets live in the query checkpoint).

    ``file_glob`` restricts the stream to matching file names, which lets a
    folder of single-file tables serve one table.  ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_table(spark: SparkSession, lake_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<lake_dir>/<name>.parquet``, a single file or a folder of part files."""
    return stream_files(spark, stream_path(lake_dir, name), schemas.RAW_TABLES[name], None, max_files_per_trigger)
