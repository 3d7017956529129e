"""Maintenance tickets from the ticket API responses: request outcomes,
landing of decoded tickets, current ticket state and counts per condominium."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.functions.time import utc_date
from ledgerlake.operators import merge
from ledgerlake.operators.versions import latest_per_key
from ledgerlake.plans._common import table
from ledgerlake.plans.registry import current_residents
from ledgerlake.sources.api import classified_responses, decoded_tickets

TICKET_COLS = ["id", "owner", "label", "done", "notes"]
TICKET_ORDER = ["fetched_at", "response_id", "pos"]


def _responses(spark: SparkSession, lake_dir: str) -> DataFrame:
    return table(spark, lake_dir, "api_responses")


def api_response_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Outcome of every API request and the number of ticket objects it yielded."""
    c = classified_responses(_responses(spark, lake_dir))
    objects = F.when(F.col("outcome") == "ok", F.size("_tickets")).otherwise(F.lit(0)).cast("int")
    return c.select("response_id", "url", "status", "outcome", objects.alias("objects"), "error")


def api_fetch_error_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Requests per UTC fetch day and outcome, with the share of the day's requests."""
    c = classified_responses(_responses(spark, lake_dir))
    per = c.groupBy(utc_date("fetched_at").alias("fetch_date"), "outcome").agg(F.count(F.lit(1)).alias("requests"))
    # At most five rows per day reach the window.
    day = Window.partitionBy("fetch_date")
    return per.withColumn("share", F.col("requests") / F.sum("requests").over(day))


def api_landing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Append the decoded tickets of successful responses to a raw api_data
    folder and the failed or undecodable requests to a failures folder, in one
    pass; returns the landed tickets."""
    c = classified_responses(_responses(spark, lake_dir))
    root = config.work_dir(spark, "api_landing")
    rows = c.select(
        "response_id", "outcome", "url", "status", "error", "fetched_at",
        F.when(F.col("outcome") == "ok", F.col("_tickets")).alias("_tickets"),
    )
    rows.write.mode("append").partitionBy("outcome").parquet(f"{root}/responses")
    landed = spark.read.parquet(f"{root}/responses").where(F.col("outcome") == "ok")
    tickets = landed.select("response_id", F.explode("_tickets").alias("t")).select("response_id", *[f"t.{c}" for c in TICKET_COLS])
    tickets.write.mode("append").parquet(f"{root}/api_data")
    return spark.read.parquet(f"{root}/api_data")


def latest_tickets(responses: DataFrame) -> DataFrame:
    """Current state of each ticket id: the version from the latest fetch
    (ties: larger response id; within one response the last occurrence), with
    the number of decoded copies."""
    t = decoded_tickets(responses).where(F.col("id").isNotNull())
    latest = latest_per_key(t, ["id"], [F.col(c) for c in TICKET_ORDER], count_as="fetch_count")
    return latest.select(*TICKET_COLS, F.col("fetched_at").alias("last_fetched_at"), "fetch_count")


TICKET_DAY_SCHEMA = (
    "id bigint, owner bigint, label string, done boolean, notes string, last_fetched_at timestamp, fetch_count bigint, "
    "fetch_day string"
)


def upsert_ticket_loads(spark: SparkSession, responses: DataFrame, table_root: str) -> int:
    """Merge the responses of fetch days (UTC) not applied yet into the ticket table
    at ``table_root``; returns its version.

    The table keeps each ticket's latest state and fetch count per fetch day.  A day
    that has grown since is merged again and replaces its earlier share, so nothing is
    lost or counted twice.
    """
    dated = responses.withColumn("fetch_day", F.coalesce(utc_date("fetched_at").cast("string"), F.lit("none")))
    # One id per fetch day and content: bounded by the calendar.
    days = dated.groupBy("fetch_day").agg(merge.content_checksum(*responses.columns).alias("content"))
    loads = {f"{r.fetch_day}:{r.content}": r.fetch_day for r in days.collect()}
    new = merge.new_loads(spark, table_root, sorted(loads))
    if not new:
        return merge.current_version(spark, table_root)
    redone = F.col("fetch_day").isin([loads[i] for i in new])
    tickets = decoded_tickets(dated.where(redone)).where(F.col("id").isNotNull()).withColumn(
        "fetch_day", F.coalesce(utc_date("fetched_at").cast("string"), F.lit("none")))
    latest = latest_per_key(tickets, ["id", "fetch_day"], [F.col(c) for c in TICKET_ORDER], count_as="fetch_count").select(
        *TICKET_COLS, F.col("fetched_at").alias("last_fetched_at"), "fetch_count", "fetch_day")
    return merge.upsert_loads(spark, table_root, latest, new, "id", schema=TICKET_DAY_SCHEMA,
                              merge_fn=lambda stored, update: stored.where(~redone).unionByName(update))


def read_tickets(spark: SparkSession, table_root: str) -> DataFrame:
    """Current state of every ticket in the table at ``table_root``."""
    days = merge.read_current(spark, table_root, TICKET_DAY_SCHEMA).withColumnRenamed("fetch_count", "_fetches")
    return latest_per_key(days, ["id"], [F.col("last_fetched_at")], extra_aggs=[F.sum("_fetches").alias("fetch_count")]).select(
        *TICKET_COLS, "last_fetched_at", "fetch_count")


def ticket_latest_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Latest fetched version of every ticket id, kept as a state table that
    each day's responses are merged into (replaying responses already merged
    leaves it unchanged)."""
    root = config.work_dir(spark, "ticket_latest_state")
    upsert_ticket_loads(spark, _responses(spark, lake_dir), root)
    return read_tickets(spark, root)


def ticket_counts_by_condominium(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Open and closed tickets per condominium of the owner's current residence."""
    tickets = latest_tickets(_responses(spark, lake_dir)).where(F.col("owner").isNotNull())
    res = current_residents(spark, lake_dir, ["condominium_id"]).select(F.col("resident_id").alias("owner"), "condominium_id")
    return tickets.join(res, "owner", "inner").groupBy("condominium_id").agg(
        F.count(F.when(~F.col("done"), 1)).alias("open_tickets"),
        F.count(F.when(F.col("done"), 1)).alias("closed_tickets"),
    )


def ticket_open_periods(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every period in which a ticket was open: from the first response that shows it open to
    the next that shows it done, reopened tickets included."""
    last = decoded_tickets(_responses(spark, lake_dir)).where("id is not null").groupBy("id", "response_id", "fetched_at").agg(
        F.max_by("done", "pos").alias("done")).where("done is not null")
    in_order = Window.partitionBy("id").orderBy("fetched_at", "response_id")
    seen = last.withColumn("was_done", F.coalesce(F.lag("done").over(in_order), F.lit(True)))
    # Sightings that leave a done ticket done belong to no period.
    periods = seen.withColumn("period", F.sum(F.expr("int(was_done and not done)")).over(in_order)).where("not (done and was_done)")
    return periods.groupBy("id", "period").agg(
        F.min(F.struct("fetched_at", "response_id")).alias("first"), F.max(F.when(F.col("done"), F.col("fetched_at"))).alias("closed_at"),
        F.count(F.when(~F.col("done"), 1)).alias("open_sightings")).select(
        "id", F.col("first.response_id").alias("opened_response_id"), F.col("first.fetched_at").alias("opened_at"), "closed_at", "open_sightings")
