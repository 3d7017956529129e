"""The transform job: the three event-time metrics as concurrent, checkpointed
streaming queries from the raw zone into processed result folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import config
from ledgerlake.streaming import metrics as M
from ledgerlake.streaming.runner import await_all
from ledgerlake.streaming.sinks import start_parquet_sink


@dataclass
class StreamSource:
    """A stream of Parquet files: a folder, optionally narrowed to file names
    matching ``glob`` (for folders holding several single-file tables)."""

    folder: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema) -> DataFrame:
        from ledgerlake.sources.lake import stream_files

        return stream_files(spark, self.folder, schema, self.glob, self.max_files_per_trigger)


def sink_paths(processed_root: str) -> dict[str, tuple[str, str]]:
    """Output folder and checkpoint folder per sink."""
    root = processed_root.rstrip("/")
    return {name: (f"{root}/{name}", f"{root}/checkpoints/{name}") for name in M.SINKS}


def run_transform(
    spark: SparkSession,
    transactions: StreamSource,
    dwellings: StreamSource,
    processed_root: str,
    available_now: bool = True,
    snapshot_dwellings: bool = False,
) -> dict[str, str]:
    """Start the three metric streams and wait for them.

    With ``available_now`` each query processes what is present and stops;
    otherwise they run until stopped.  Any failing query stops the others and
    the failure is raised.  ``snapshot_dwellings`` joins against a static read
    of the dwellings folder (no join state; dwellings landing later are not
    seen).
    Returns the output folder of each sink.
    """
    from ledgerlake import schemas

    config.tune(spark)
    tx = transactions.read(spark, schemas.TRANSACTIONS)
    if snapshot_dwellings:
        reader = spark.read.schema(schemas.DWELLINGS)
        if dwellings.glob:
            reader = reader.option("pathGlobFilter", dwellings.glob)
        dw = reader.parquet(dwellings.folder)
    else:
        dw = dwellings.read(spark, schemas.DWELLINGS)
    frames = M.build_metrics(tx, dw)
    paths = sink_paths(processed_root)
    queries = [
        start_parquet_sink(frames[name], out, ckpt, query_name=None, available_now=available_now, count_state=False, small_rows=True)
        for name, (out, ckpt) in paths.items()
    ]
    if available_now:
        await_all(spark, queries)
    return {name: out for name, (out, _) in paths.items()}
