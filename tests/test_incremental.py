from pyspark.sql import functions as F

from ledgerlake import config, schemas
from ledgerlake.operators import merge
from ledgerlake.plans import curated
from ledgerlake.plans.curated import merge_transaction_loads, write_curated_by_month
from ledgerlake.functions.time import month_start
from ledgerlake.operators.versions import dedup_transactions
from ledgerlake.streaming.transform import StreamSource, run_transform


def test_transform_starts_on_empty_folders(spark):
    root = config.work_dir(spark, "empty-start")
    for name, schema in [("tx", schemas.TRANSACTIONS), ("dw", schemas.DWELLINGS)]:
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}")
    outputs = run_transform(spark, StreamSource(f"{root}/tx"), StreamSource(f"{root}/dw"), f"{root}/processed")
    assert all(spark.read.parquet(p).count() == 0 for p in outputs.values())


def test_incremental_merges_equal_one_merge_and_replays_change_nothing(spark, odd):
    tx = spark.read.parquet(f"{odd}/property_transactions.parquet")
    cut1, cut2 = F.lit("2024-03-01").cast("timestamp"), F.lit("2024-06-01").cast("timestamp")
    root = config.work_dir(spark, "merge-test")
    v1 = merge_transaction_loads(spark, tx.where(F.col("landed_at") < cut1), root)
    v2 = merge_transaction_loads(spark, tx.where(F.col("landed_at") < cut2), root)
    v3 = merge_transaction_loads(spark, tx, root)
    v4 = merge_transaction_loads(spark, tx, root)
    assert (v1, v2, v3, v4) == (1, 2, 3, 3)
    stepwise = merge.read_current(spark, root, schemas.TRANSACTIONS)
    once = dedup_transactions(tx).select(*curated.TX_COLS)
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, once.collect()))


def test_a_small_load_rewrites_only_the_buckets_it_touches(spark):
    root = config.work_dir(spark, "bucket-test")
    rows = lambda ids, value: spark.createDataFrame([(i, value) for i in ids], "id long, value long")
    put = lambda df, load: merge.upsert_loads(spark, root, df, [load], "id", [F.col("value")], "value")
    put(rows(range(1000), 1), "a")
    before = set(merge.read_current(spark, root, "id long, value long").inputFiles())
    # A merge that broke off before it was logged: its folder and bucket records don't count.
    log = spark.read.parquet(f"{root}/{merge.LOG}")
    put(rows(range(1000), 5), "broken")
    log.checkpoint().write.mode("overwrite").parquet(f"{root}/{merge.LOG}")
    put(rows([3, 2000], 2), "b")
    current = merge.read_current(spark, root, "id long, value long")
    assert len(before - set(current.inputFiles())) <= 2
    assert sorted(map(tuple, current.collect())) == [(i, 2 if i == 3 else 1) for i in range(1000)] + [(2000, 2)]


def test_month_partitions_outside_the_new_data_are_kept(spark, sf001, tmp_path):
    deals = dedup_transactions(spark.read.parquet(f"{sf001}/property_transactions.parquet"))
    curated_rows = deals.withColumn("month", month_start("transaction_date"))
    path = str(tmp_path / "curated")
    write_curated_by_month(curated_rows, path)
    before = spark.read.parquet(path).count()
    march = curated_rows.where(F.col("month") == F.lit("2024-03-01").cast("date"))
    write_curated_by_month(march.limit(5), path)
    after = spark.read.parquet(path)
    assert after.where(F.col("month") == F.lit("2024-03-01").cast("date")).count() == 5
    assert after.count() == before - march.count() + 5


def test_ticket_state_replay_changes_nothing(spark, sf001):
    from ledgerlake.plans import tickets

    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    first_day = responses.agg(F.min("fetched_at")).first()[0]
    root = config.work_dir(spark, "ticket-replay")
    # The cut falls within a day, whose later responses must still arrive.
    early = responses.where(F.col("fetched_at") < F.lit(first_day) + F.expr("INTERVAL 30 DAYS 12 HOURS"))
    v1 = tickets.upsert_ticket_loads(spark, early, root)
    v2 = tickets.upsert_ticket_loads(spark, responses, root)
    v3 = tickets.upsert_ticket_loads(spark, responses, root)
    assert (v1, v2, v3) == (1, 2, 2)
    state = tickets.read_tickets(spark, root)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, tickets.latest_tickets(responses).collect()))
