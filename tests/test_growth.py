"""What jobs hold and read again as tables grow.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake import config, schemas
from ledgerlake.operators.components import _hang, _lift
from ledgerlake.plans import _common, restatement
from ledgerlake.plans import metrics as metrics_plans
from ledgerlake.plans.curated import validate_transactions
from ledgerlake.sources.lake import stream_table
from ledgerlake.streaming import blocks, metrics, transform
from ledgerlake.streaming.runner import await_all
from ledgerlake.streaming.sinks import start_parquet_sink
from ledgerlake.streaming.transform import StreamSource

HOMES = 100


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root, day = str(tmp_path_factory.mktemp("growth")), dt.date(2024, 1, 1)
    seen = dt.datetime(2024, 1, 1)
    deals = [(i, i % HOMES, i % 7, day + dt.timedelta(days=i // 500), Decimal(100 + i), seen) for i in range(1000)]
    homes = [(i, "flat", i % 3, Decimal(1000 + i), seen) for i in range(HOMES)]
    spark.createDataFrame(deals, schemas.TRANSACTIONS).coalesce(1).write.parquet(f"{root}/property_transactions.parquet")
    spark.createDataFrame(homes, schemas.DWELLINGS).coalesce(1).write.parquet(f"{root}/dwellings.parquet")
    people = spark.range(7).selectExpr("id as resident_id", "'made up' as name", "timestamp'2024-01-01' as extracted_at")
    fields = [f"cast({f.name if f.name in people.columns else 'null'} as {f.dataType.simpleString()}) as {f.name}"
              for f in schemas.RAW_TABLES["residents"].fields]
    people.selectExpr(*fields).write.parquet(f"{root}/residents.parquet")
    return root


@pytest.fixture()
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_streams_hold_sums_of_neighbouring_residents_together(spark, lake):
    config.tune(spark)
    root = config.work_dir(spark, "sums-test")
    held = _state(start_parquet_sink(metrics.amount_by_resident(stream_table(spark, lake, "property_transactions")), f"{root}/out", f"{root}/checkpoint"))
    assert max(op["numRowsTotal"] for op in held) == 2  # days, on each of which all seven residents have deals


def test_sums_of_one_window_from_several_micro_batches_are_added_up(spark, tmp_path):
    folder, seen = str(tmp_path / "property_transactions.parquet"), dt.datetime(2024, 1, 9)
    root = config.work_dir(spark, "sums-test")
    for days in ([1, 1], [1], [9]):  # the same deal comes again, then a later one closes its window
        deals = [(1, 1, who, dt.date(2024, 1, day), Decimal(10), seen) for day in days for who in (5, None)]
        spark.createDataFrame(deals, schemas.TRANSACTIONS).coalesce(1).write.mode("append").parquet(folder)
        start_parquet_sink(metrics.amount_by_resident(stream_table(spark, str(tmp_path), "property_transactions")),
                           f"{root}/out", f"{root}/checkpoint").awaitTermination()
    found = {(r.resident_id, r.window.start.day, r.total_amount) for r in spark.read.parquet(f"{root}/out").collect()}
    assert found == {(5, 1, Decimal(30)), (None, 1, Decimal(30))}


def test_a_day_of_a_thousand_neighbouring_keys_travels_as_one_row(spark):
    rows = spark.range(1000).selectExpr("id", "timestamp'2024-01-01' as event_time", "1L as value")
    assert blocks.summed_by_time(rows, "id").count() == 1


def _state(query) -> list[dict]:
    query.awaitTermination()
    return [op for p in query.recentProgress for op in p["stateOperators"]]


@pytest.fixture()
def started(monkeypatch):
    """The queries that jobs wait for."""
    found = []

    def wait(spark, queries):
        found.extend(queries)
        return await_all(spark, queries)

    for module in (_common, transform):
        monkeypatch.setattr(module, "await_all", wait)
    return found


def test_metric_jobs_look_no_rows_up_to_count_them(spark, lake, started):
    transform.run_transform(spark, StreamSource(f"{lake}/property_transactions.parquet"), StreamSource(f"{lake}/dwellings.parquet"),
                            config.work_dir(spark, "counts-test"))
    assert len(started) == 3 and not any(op["numRowsTotal"] for query in started for op in _state(query))
    assert spark.conf.get(config.STATE_ROW_COUNTS, "true") == "true"


def test_single_metrics_look_no_rows_up_to_count_them(spark, lake, started):
    assert metrics_plans.hourly_transactions_by_condominium(spark, lake).count() > 0
    assert len(started) == 1 and not any(op["numRowsTotal"] for op in _state(started[0]))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_sorts_no_deals(spark, lake, no_broadcast):
    tables = [spark.read.parquet(f"{lake}/{t}.parquet") for t in ("property_transactions", "dwellings", "residents")]
    assert "SortMergeJoin" not in _plan(validate_transactions(*tables))


ONE_RESULT = ["'m' as metric", "cast(id as string) as group_key", "timestamp'2024-01-01' as window_start",
              "timestamp'2024-01-02' as window_end", "cast(id as decimal(20,2)) as value"]


def test_restatement_sorts_no_windows(spark, no_broadcast):
    one = spark.range(10).selectExpr(*ONE_RESULT)
    for df in (restatement.wrong_windows(one, one), restatement.restated(one, one.withColumnRenamed("value", "restated_value"))):
        assert "SortMergeJoin" not in _plan(df)


def test_components_sort_no_edges(spark, no_broadcast):
    edges = spark.range(10).selectExpr("id + 1 as u", "id as v")
    assert "SortMergeJoin" not in _plan(_hang(edges)) + _plan(_lift(edges))
