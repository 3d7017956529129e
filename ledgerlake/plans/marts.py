"""Tables made for their readers: a scorecard for managers, deal facts for
analysts and exports without names for outsiders."""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.plans._common import table
from ledgerlake.plans.fees import overdue_fees_by_property
from ledgerlake.plans.registry import current_dwellings, current_residents
from ledgerlake.plans.reports import curated_deals
from ledgerlake.plans.tickets import ticket_counts_by_condominium


def condominium_scorecard(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per registered condominium: its current dwellings and residents, and the
    deals, overdue fees and open tickets that lead to it; zero where there are none.

    Deals and fees are summed per dwelling before they meet the registry, so a dwelling
    with very many deals is one row in every join.
    """
    deals = curated_deals(spark, lake_dir).groupBy("property_id").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("amount").alias("deal_amount"))
    fees = overdue_fees_by_property(spark, lake_dir).select("property_id", "overdue_amount")
    homes = current_dwellings(spark, lake_dir, ["condominium_id"]).join(deals, "property_id", "left").join(
        fees, "property_id", "left").groupBy("condominium_id").agg(
        F.count(F.lit(1)).alias("dwellings"), *[F.sum(c).alias(c) for c in ("deals", "deal_amount", "overdue_amount")])
    people = current_residents(spark, lake_dir, ["condominium_id"]).groupBy("condominium_id").agg(
        F.count(F.lit(1)).alias("residents"))
    tickets = ticket_counts_by_condominium(spark, lake_dir).select("condominium_id", "open_tickets")
    found = table(spark, lake_dir, "condominiums").select("condominium_id", "name")
    for part in (homes, people, tickets):
        found = found.join(part, "condominium_id", "left")
    kinds = {"dwellings": "long", "residents": "long", "deals": "long", "deal_amount": "decimal(20,2)",
             "overdue_amount": "decimal(20,2)", "open_tickets": "long"}
    return found.select("condominium_id", "name", *[
        F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])


def _versions(snapshots: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each id's snapshots in order of time: as many as there were loads."""
    return snapshots.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.array_sort(F.collect_set(F.struct("extracted_at", *columns))).alias(f"{key}_versions"))


def _in_force(versions: str) -> Column:
    """The last version taken before the end of the deal's day."""
    end = F.date_add("transaction_date", 1).cast("timestamp")
    return F.try_element_at(F.filter(versions, lambda v: v.extracted_at < end), F.lit(-1))


def deal_facts_as_of(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every curated deal with its dwelling and resident as registered at the end of
    the deal's day (UTC).  Later snapshots never change a row; where no version was in
    force, its columns are null."""
    config.tune(spark)
    dwellings = _versions(table(spark, lake_dir, "dwellings"), "property_id", ["property_type", "property_value", "condominium_id"])
    residents = _versions(table(spark, lake_dir, "residents"), "resident_id", ["condominium_id"])
    facts = curated_deals(spark, lake_dir).join(dwellings, "property_id", "left").join(residents, "resident_id", "left").withColumns(
        {"home": _in_force("property_id_versions"), "person": _in_force("resident_id_versions")})
    return facts.select(
        "transaction_id", "transaction_date", "amount", "property_id", "home.property_type", "home.property_value",
        F.col("home.condominium_id").alias("property_condominium_id"), F.col("home.extracted_at").alias("property_version"),
        "resident_id", F.col("person.condominium_id").alias("resident_condominium_id"),
        F.col("person.extracted_at").alias("resident_version"))


def keyed_token(key: bytes) -> Callable[[str], Column]:
    """A function that replaces ids by their HMAC-SHA256 under ``key``; null stays null.

    It runs in Python, not as a SQL expression, because literals of expressions show up
    in query plans and event logs, and the key must not.
    """

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: None if pd.isna(i) else hmac.new(key, i.encode(), "sha256").hexdigest())

    # As text: whole numbers with nulls among them would arrive as rounded floats.
    return lambda column: token(F.col(column).cast("string"))


def export_pseudonymised(residents: DataFrame, transactions: DataFrame, key: bytes, folder: str) -> None:
    """Write both tables below ``folder`` with ``resident_token`` in place of resident
    ids and without names and addresses.  The same key gives the same tokens in every
    run; it is not stored."""
    token = keyed_token(key)
    residents.select(token("resident_id").alias("resident_token"), "condominium_id", "registration_date", "extracted_at").write.parquet(
        f"{folder}/residents")
    transactions.withColumn("resident_id", token("resident_id")).withColumnRenamed("resident_id", "resident_token").write.parquet(
        f"{folder}/property_transactions")


def resident_pseudonymised_export(spark: SparkSession, lake_dir: str, key: bytes | None = None) -> DataFrame:
    """Export the registry and the deals for outside analysts; returns the exported
    registry.  Without ``key`` a random one is used and forgotten, so this export joins
    with no other."""
    folder = config.work_dir(spark, "pseudonymised")
    export_pseudonymised(table(spark, lake_dir, "residents"), table(spark, lake_dir, "property_transactions"),
                         key or secrets.token_bytes(32), folder)
    return spark.read.parquet(f"{folder}/residents")
