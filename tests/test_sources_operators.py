import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import tickets


def fake_transport(url, timeout_s):
    # Made-up responses standing in for the ticket API.
    if url.endswith("/1"):
        return 200, '{"id": 1, "owner": 7, "label": "x", "done": false}', None
    if url.endswith("/2"):
        return 204, "", None
    if url.endswith("/3"):
        return 404, "<html>not found</html>", "HTTP 404: Not Found"
    return None, None, "TimeoutError: timed out"


def _write_csv(folder, name, text):
    """Write a made-up export file for the test."""
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")


def test_ticket_state_merge_equals_one_pass(spark, sf001, scratch):
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    cut = responses.agg(F.percentile_approx("response_id", 0.5)).first()[0]
    tickets.upsert_ticket_loads(spark, responses.where(F.col("response_id") <= cut), scratch)
    tickets.upsert_ticket_loads(spark, responses, scratch)
    once = tickets.latest_tickets(responses)
    assert sorted(map(tuple, tickets.read_tickets(spark, scratch).collect())) == sorted(map(tuple, once.collect()))
