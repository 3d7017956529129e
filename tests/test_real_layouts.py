"""Tables kept as folders, loads that grow, other time zones and odd JSON bodies."""

import os
import time

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators.components import connected_components
from ledgerlake.plans import curated, metrics, registry
from ledgerlake.schemas import TRANSACTIONS
from ledgerlake.operators import merge


def test_streamed_query_reads_tables_kept_as_folders(spark, sf0001, scratch):
    for name in ("property_transactions", "dwellings"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    one, many = (sorted(map(str, metrics.hourly_amount_by_resident(spark, d).collect())) for d in (sf0001, scratch))
    assert one and one == many


def test_merging_a_day_in_two_parts_equals_one_merge(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/property_transactions.parquet")
    noon = F.hour("landed_at") < 12
    curated.merge_transaction_loads(spark, rows.where(noon), f"{scratch}/parts")
    curated.merge_transaction_loads(spark, rows, f"{scratch}/parts")
    curated.merge_transaction_loads(spark, rows, f"{scratch}/once")
    parts, once = (sorted(map(str, merge.read_current(spark, f"{scratch}/{x}", TRANSACTIONS).collect())) for x in ("parts", "once"))
    assert parts == once


def test_current_residents_do_not_depend_on_the_local_time_zone(spark, sf0001):
    want = registry.resident_current(spark, sf0001).count()
    os.environ["TZ"] = "America/Sao_Paulo"
    time.tzset()
    try:
        assert registry.resident_current(spark, sf0001).count() == want > 0
    finally:
        os.environ["TZ"] = "UTC"
        time.tzset()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (None, 3), (40, 39)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200}
    assert len(found) == len(want) and {r.node: r.component for r in found} == want
