"""A curated table in buckets with keyed upserts and a log of applied loads.

Rows are dealt into buckets by the hash of their key.  A merge reads and writes only the
buckets that its load touches, in a new folder; the table's other files stay as they are.
``_buckets`` records the folder of each bucket, and ``_loads`` the applied loads.  The latter is
written last and makes a merge count, so one that breaks off leaves nothing that readers see,
and replaying a load changes nothing.  Earlier versions stay readable until they are cleaned up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlake.operators.versions import latest_per_key

LOG, BUCKET_LOG = "_loads", "_buckets"
BUCKETS = 64  # of a new table


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def applied_loads(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_present(spark, f"{root}/{LOG}")


def content_checksum(*columns: str | Column) -> Column:
    """What a group of rows holds, whatever their order: their number and the sum of their hashes."""
    return F.concat_ws(":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")))


def current_version(spark: SparkSession, root: str) -> int:
    log = applied_loads(spark, root)
    if log is None:
        return 0
    v = log.agg(F.max("version")).first()[0]
    return int(v or 0)


def _bucket_paths(spark: SparkSession, root: str) -> tuple[dict[int, str], int | None]:
    """The current folder of every bucket that holds rows, and how many buckets the table has."""
    log = applied_loads(spark, root)
    if log is None:
        return {}, None
    merged = spark.read.parquet(f"{root}/{BUCKET_LOG}").join(log.select("folder").distinct(), "folder")
    latest = merged.groupBy("bucket").agg(F.max_by(F.struct("folder", "filled", "of"), "version").alias("x")).collect()
    return {r.bucket: f"{root}/{r.x.folder}/bucket={r.bucket}" for r in latest if r.x.filled}, latest[0].x.of if latest else None


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    return _read(spark, list(_bucket_paths(spark, root)[0].values()), schema)


def _read(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_rows(stored: DataFrame, updates: DataFrame, key: Sequence[str], order: Sequence[Column], update_wins_on: str) -> DataFrame:
    """Upsert: per key, the update replaces the stored row when its
    ``update_wins_on`` value is later or equal; otherwise the stored row stays.

    ``updates`` may hold several rows per key; the greatest by ``order`` is
    the one merged.
    """
    cols = stored.columns
    incoming = latest_per_key(updates.select(*cols), key, order).withColumn("_src", F.lit(1))
    both = stored.withColumn("_src", F.lit(0)).unionByName(incoming)
    merged = latest_per_key(both, key, [F.col(update_wins_on), F.col("_src")])
    return merged.select(*cols)


def upsert_loads(
    spark: SparkSession,
    root: str,
    updates: DataFrame,
    load_ids: Sequence[str],
    key: str,
    order: Sequence[Column] | None = None,
    update_wins_on: str | None = None,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    schema=None,
    buckets: int = BUCKETS,
) -> int:
    """Merge ``updates`` (the rows of the loads ``load_ids``) into the table at
    ``root`` unless every one of those loads was applied before.  Returns the
    table version after the call.

    The merge is ``merge_rows(stored, updates, [key], order, update_wins_on)``
    unless ``merge_fn(stored, updates)`` is given, which gets the stored rows of the buckets
    that ``updates`` touches and keeps each row's ``key``.  ``schema`` is the stored table's
    schema (default: that of ``updates``); ``buckets`` counts for a new table only.
    """
    log = applied_loads(spark, root)
    # The log has one row per applied load, not per data row.
    entries = [] if log is None else log.select("load_id", "version", "folder").collect()
    done = {r.load_id for r in entries}
    latest = max(entries, key=lambda r: r.version, default=None)
    current = latest.version if latest else 0
    if set(load_ids) <= done:
        return current
    if done & set(load_ids):
        raise ValueError("a merge must not mix applied and new loads")
    version = current + 1
    schema = schema or updates.schema
    paths, of = _bucket_paths(spark, root)
    of = of or buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(of)).cast("int")
    touched = [r.b for r in updates.select(bucket.alias("b")).distinct().collect()]
    stored = _read(spark, [paths[b] for b in touched if b in paths], schema)
    merged = merge_rows(stored, updates, [key], order, update_wins_on) if merge_fn is None else merge_fn(stored, updates)
    # A name of its own: a run that broke off before the log was written blocks no later one.
    folder = f"v{version}-{uuid4().hex[:12]}"
    merged.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{root}/{folder}")
    filled = {r.bucket for r in spark.read.schema("bucket int").parquet(f"{root}/{folder}").distinct().collect()}
    spark.createDataFrame([(b, version, folder, b in filled, of) for b in touched], "bucket int, version int, folder string, filled boolean, of int").coalesce(
        1).write.mode("append").parquet(f"{root}/{BUCKET_LOG}")
    entries = spark.createDataFrame([(str(i), version, folder) for i in load_ids], "load_id string, version int, folder string")
    entries.write.mode("append").parquet(f"{root}/{LOG}")
    return version


def new_loads(spark: SparkSession, root: str, load_ids: Sequence[str]) -> list[str]:
    """The load ids not yet recorded in the table's log."""
    log = applied_loads(spark, root)
    done = set() if log is None else {r.load_id for r in log.select("load_id").collect()}
    return [i for i in load_ids if i not in done]
