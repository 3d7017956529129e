"""Change feeds, the ledger, column types of raw data and ticket periods."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import any_json, curated, fees, fees_sql, ledger, ledger_sql, registry_changes, registry_changes_sql, tickets, tickets_sql
from ledgerlake.sources.lake import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (fees.fee_folder_type_report, fees_sql.FEE_FOLDER_TYPE_REPORT),
    (tickets.ticket_open_periods, tickets_sql.TICKET_OPEN_PERIODS),
    (registry_changes.registry_snapshot_changes, registry_changes_sql.REGISTRY_SNAPSHOT_CHANGES),
    (ledger.resident_amount_ledger, ledger_sql.RESIDENT_AMOUNT_LEDGER),
], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    lake = request.getfixturevalue(folder)
    assert_same(fn(spark, lake), duck(lake), sql)


def test_ledger_load_by_load_equals_all_at_once_and_the_curated_totals(spark, sf0001, scratch):
    deals = read_table(spark, sf0001, "property_transactions")
    cuts = [r.d for r in deals.selectExpr("date(landed_at) d").distinct().orderBy("d").collect()][40::60]
    for cut in cuts:
        ledger.post_loads(deals.where(F.to_date("landed_at") <= F.lit(cut)), scratch)
    ledger.post_loads(deals, scratch)
    ledger.post_loads(deals, scratch)
    found = sorted(map(tuple, ledger.ledger_changes(spark, scratch).collect()))
    assert found == sorted(map(tuple, ledger.resident_amount_ledger(spark, sf0001).collect()))
    sums = defaultdict(int)
    for resident, _, change, _ in found:
        sums[resident] += change
    want = curated.transaction_dedup(spark, sf0001).where("resident_id is not null").groupBy("resident_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("s")).where("s != 0").collect()
    assert {k: v for k, v in sums.items() if v} == {r.resident_id: r.s for r in want}


def test_any_json_lands_typed_columns(spark, scratch):
    # Made-up bodies with mixed types, keys that differ in case or white space, and invalid texts.
    rnd = random.Random(3)
    makers = {"id": lambda: rnd.randrange(9), "ID": lambda: rnd.choice([1, 2.5]), "flag": lambda: rnd.random() < 0.5, "mixed": lambda: rnd.choice(
        [1, "ü", None, {"a": 1}, [1, 2]]), "none": lambda: None, " spaced key ": lambda: "x", "big": lambda: 10**20, "flag or 1": lambda: rnd.choice([True, 1])}
    objects = [{k: m() for k, m in makers.items() if rnd.random() < 0.7} for _ in range(60)]
    bodies = [json.dumps(o, ensure_ascii=i % 2 == 0) for i, o in enumerate(objects[:30])]
    bodies += [json.dumps([*objects[i : i + 3], 5, None]) for i in range(30, 60, 3)] + ["[]", "7"]
    bad = ['{"id": 1', '{"id": 1}x', '{"id": 1}]', "", None]
    rows = [(i, 200, b) for i, b in enumerate(bodies + bad)] + [(900, 404, '{"id": 1, "other": 2}')]
    found = any_json.land_any_json(spark.createDataFrame(rows, "response_id long, status int, body string"), scratch)
    kinds = {"id": "bigint", "ID": "double", "flag": "boolean", "mixed": "string", "none": "string", " spaced key ": "string", "big": "double", "flag or 1": "string"}
    want = {k: (kind, sum(o.get(k) is not None for o in objects)) for k, kind in kinds.items()}
    assert {r.column_name: (r.data_type, r.filled) for r in found.collect()} == want
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        landed = spark.read.parquet(f"{scratch}/objects")
        assert dict(landed.dtypes) == kinds
        texts = sorted(str(r[0]) for r in landed.select("mixed").collect())
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    text = lambda v: v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    assert texts == sorted(str(text(o.get("mixed"))) for o in objects)
    assert spark.read.parquet(f"{scratch}/failures").count() == len(bad) + 1


def test_columns_of_the_ticket_api(spark, sf001):
    found = {r.column_name: (r.data_type, r.filled) for r in any_json.api_any_json_landing(spark, sf001).collect()}
    assert {k: v[0] for k, v in found.items()} == {"id": "bigint", "owner": "bigint", "label": "string", "done": "boolean", "notes": "string"}
    objects = tickets.api_landing(spark, sf001)
    assert {k: v[1] for k, v in found.items()} == objects.agg(*(F.count(c).alias(c) for c in found)).first().asDict()
