"""Registry views built from the weekly snapshot loads: current versions,
change histories and cleaned condominium names.

Residents and dwellings grow with the data and are never broadcast; the
condominium registry has a fixed size, and adaptive execution broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from ledgerlake import config, schemas
from ledgerlake.functions.text import name_key, squash_spaces, trim_lower
from ledgerlake.operators import merge
from ledgerlake.operators.sequences import extend_history
from ledgerlake.operators.versions import current_snapshot, upsert_snapshot
from ledgerlake.plans._common import table

RESIDENT_ATTRS = ["name", "condominium_id", "registration_date", "email"]


def current_residents(spark: SparkSession, lake_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest snapshot row per resident; ``columns`` limits the attributes kept
    (and read from storage)."""
    res = table(spark, lake_dir, "residents")
    if columns is not None:
        res = res.select("resident_id", "extracted_at", *[c for c in columns if c not in ("resident_id", "extracted_at")])
    return current_snapshot(res, "resident_id")


def current_dwellings(spark: SparkSession, lake_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest snapshot row per dwelling with ``type_norm``; ``columns`` limits
    the attributes kept (and read from storage)."""
    dw = table(spark, lake_dir, "dwellings")
    if columns is not None:
        wanted = [c for c in columns if c not in ("property_id", "extracted_at", "type_norm")]
        if "type_norm" in columns and "property_type" not in wanted:
            wanted.append("property_type")
        dw = dw.select("property_id", "extracted_at", *wanted)
    cur = current_snapshot(dw, "property_id")
    if "property_type" in cur.columns:
        cur = cur.withColumn("type_norm", trim_lower("property_type"))
    return cur


RESIDENT_CURRENT_SCHEMA = StructType(schemas.RESIDENTS.fields + [StructField("first_seen", TimestampType(), True)])


def _load() -> Column:
    """Name of a row's snapshot load: microseconds since the epoch, since formatted times
    would depend on time zones."""
    return F.coalesce(F.unix_micros("extracted_at").cast("string"), F.lit("none"))


def _new_resident_loads(spark: SparkSession, residents: DataFrame, table_root: str) -> list[str]:
    # One id per snapshot load: bounded by the load calendar, not the data.
    return merge.new_loads(spark, table_root, sorted(r.load for r in residents.select(_load().alias("load")).distinct().collect()))


def upsert_resident_loads(spark: SparkSession, residents: DataFrame, table_root: str) -> int:
    """Upsert the weekly resident loads (one per snapshot time) not applied
    yet into the current-resident table at ``table_root``; returns its version."""
    new = _new_resident_loads(spark, residents, table_root)
    if not new:
        return merge.current_version(spark, table_root)
    rows = residents.where(_load().isin(new))
    return merge.upsert_loads(
        spark, table_root, rows, new, "resident_id", schema=RESIDENT_CURRENT_SCHEMA,
        merge_fn=lambda stored, upd: upsert_snapshot(stored, upd, "resident_id"),
    )


def resident_current(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Latest snapshot version of every resident, with the first time it was
    seen, kept as a current table that each weekly load is upserted into."""
    root = config.work_dir(spark, "resident_current")
    upsert_resident_loads(spark, table(spark, lake_dir, "residents"), root)
    cur = merge.read_current(spark, root, RESIDENT_CURRENT_SCHEMA)
    return cur.select("resident_id", *RESIDENT_ATTRS, "extracted_at", "first_seen")


RESIDENT_HISTORY_SCHEMA = StructType(
    [schemas.RESIDENTS[c] for c in ("resident_id", *RESIDENT_ATTRS)]
    + [StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType()), StructField("is_current", BooleanType())])


def extend_resident_history(spark: SparkSession, residents: DataFrame, table_root: str) -> int:
    """Apply the weekly resident loads not applied yet to the history at ``table_root``;
    returns its version.

    A load closes the open version of the residents it changed, and reads and rewrites only
    their buckets.  Loads must arrive in the order of their snapshot times: the history no
    longer knows in which snapshots a closed version stood, so an older load raises an error.
    """
    new = _new_resident_loads(spark, residents, table_root)
    if not new:
        return merge.current_version(spark, table_root)
    log = merge.applied_loads(spark, table_root)
    applied = [] if log is None else [int(r.load_id) for r in log.select("load_id").collect() if r.load_id != "none"]
    if applied and min(-1 if i == "none" else int(i) for i in new) < max(applied):
        raise ValueError("a resident load is older than the history, which takes loads in the order of their snapshots")
    return merge.upsert_loads(
        spark, table_root, residents.where(_load().isin(new)), new, "resident_id", schema=RESIDENT_HISTORY_SCHEMA,
        merge_fn=lambda stored, upd: extend_history(stored, upd, "resident_id", "extracted_at", RESIDENT_ATTRS),
    )


def resident_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Validity intervals of each distinct resident version across snapshots, kept as a
    table that each weekly load extends."""
    root = config.work_dir(spark, "resident_history")
    extend_resident_history(spark, table(spark, lake_dir, "residents"), root)
    return merge.read_current(spark, root, RESIDENT_HISTORY_SCHEMA)


def dwelling_current(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Latest snapshot version of every dwelling with its normalised type."""
    return current_dwellings(spark, lake_dir).select(
        "property_id", "property_type", "type_norm", "condominium_id", "property_value", "extracted_at"
    )


def dwelling_value_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every change of a dwelling's appraised value between consecutive snapshots."""
    snaps = table(spark, lake_dir, "dwellings").where(F.col("property_id").isNotNull()).distinct()
    w = Window.partitionBy("property_id").orderBy("extracted_at")
    with_prev = snaps.withColumn("old_value", F.lag("property_value").over(w)).withColumn(
        "_has_prev", F.lag(F.lit(1)).over(w).isNotNull()
    )
    changed = with_prev.where(F.col("_has_prev") & ~F.col("old_value").eqNullSafe(F.col("property_value")))
    old, new = F.col("old_value"), F.col("property_value")
    pct = F.when(old.isNotNull() & new.isNotNull() & (old != 0), ((new - old) / old).cast("double"))
    return changed.select(
        "property_id", F.col("extracted_at").alias("changed_at"), "old_value",
        new.alias("new_value"), pct.alias("pct_change"),
    )


def condominium_name_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Names (spaces squashed, case-folded) registered under two or more ids."""
    condos = table(spark, lake_dir, "condominiums").where(F.col("name").isNotNull())
    keyed = condos.select(name_key("name").alias("name_norm"), "condominium_id")
    grouped = keyed.groupBy("name_norm").agg(
        F.sort_array(F.collect_set("condominium_id")).alias("ids"),
    )
    return grouped.withColumn("id_count", F.size("ids").cast("long")).where(F.col("id_count") >= 2)


def condominium_registry_clean(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Condominium registry with white space cleaned in names and cities and a
    flag for names registered under another id too.  The registry has a fixed
    size, so counting names over a window is cheap."""
    condos = table(spark, lake_dir, "condominiums")
    clean = condos.select(
        "condominium_id", squash_spaces("name").alias("name_clean"), "address",
        squash_spaces("city").alias("city_clean"), "created_date",
    ).withColumn("_key", name_key("name_clean"))
    ids_per_name = clean.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.countDistinct("condominium_id").alias("_ids")
    )
    flagged = clean.join(ids_per_name, "_key", "left")
    return flagged.select(
        "condominium_id", "name_clean", "address", "city_clean", "created_date",
        F.coalesce(F.col("_ids") > 1, F.lit(False)).alias("duplicate_name"),
    )


def resident_count_by_condominium(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current residents per condominium; ``registered`` tells whether the
    condominium id exists in the registry."""
    cur = current_residents(spark, lake_dir, ["condominium_id"])
    counts = cur.groupBy("condominium_id").agg(F.count(F.lit(1)).alias("residents"))
    known = table(spark, lake_dir, "condominiums").select("condominium_id").distinct().withColumn("_reg", F.lit(True))
    return counts.join(known, "condominium_id", "left").select(
        "condominium_id", "residents", F.coalesce("_reg", F.lit(False)).alias("registered")
    )


def dwelling_value_stats_by_type(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distribution of current appraised values per condominium and normalised type."""
    cur = current_dwellings(spark, lake_dir, ["condominium_id", "type_norm", "property_value"])
    return cur.groupBy("condominium_id", "type_norm").agg(
        F.count(F.lit(1)).alias("dwellings"),
        F.min("property_value").alias("min_value"),
        F.max("property_value").alias("max_value"),
        F.avg(F.col("property_value").cast("double")).alias("avg_value"),
    )


def dwelling_value_outliers(spark: SparkSession, lake_dir: str, z_limit: float = 3.0, min_group: int = 5) -> DataFrame:
    """Dwellings whose current value lies more than ``z_limit`` population
    standard deviations from the mean of their (condominium, type) group."""
    cur = current_dwellings(spark, lake_dir, ["condominium_id", "type_norm", "property_value"]).withColumn("_v", F.col("property_value").cast("double"))
    stats = cur.where(F.col("_v").isNotNull()).groupBy("condominium_id", "type_norm").agg(
        F.count("_v").alias("_n"), F.avg("_v").alias("_mean"), F.stddev_pop("_v").alias("_sd")
    ).where((F.col("_n") >= min_group) & (F.col("_sd") > 0))
    stats = stats.select(F.col("condominium_id").alias("_sc"), F.col("type_norm").alias("_st"), "_mean", "_sd")
    cond = F.col("condominium_id").eqNullSafe(F.col("_sc")) & F.col("type_norm").eqNullSafe(F.col("_st"))
    # One stats row per (condominium, type): bounded by the fixed condominium registry.
    joined = cur.join(stats, cond, "inner")
    z = (F.col("_v") - F.col("_mean")) / F.col("_sd")
    return joined.withColumn("z_score", z).where(F.abs("z_score") > z_limit).select(
        "property_id", "condominium_id", "type_norm", "property_value", "z_score"
    )
