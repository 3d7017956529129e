"""Hand-written arrivals through the transform job, restarted on the same
checkpoints after each arrival.  All rows are made up for the test."""

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
import pytest

from ledgerlake import config, schemas
from ledgerlake.plans._common import run_to_folder
from ledgerlake.plans.landing import land_each
from ledgerlake.sources.lake import stream_files
from ledgerlake.streaming.sinks import start_parquet_sink


def _tx(spark, rows):
    landed = dt.datetime(2024, 1, 10)
    return spark.createDataFrame([(i, 1, 50 + i, d, Decimal("10.00"), landed) for i, d in rows], schemas.TRANSACTIONS)


def _dw(spark):
    return spark.createDataFrame([(1, "apartment", 100, Decimal("1.00"), dt.datetime(2024, 1, 1))], schemas.DWELLINGS)


def test_batches_of_small_rows_are_not_cut_by_bytes(spark):
    root = config.work_dir(spark, "batches-test")
    _tx(spark, [(i, dt.date(2024, 1, 1)) for i in range(50)]).coalesce(1).write.parquet(f"{root}/in")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows])], ["n"])

    found = stream_files(spark, f"{root}/in", schemas.TRANSACTIONS).groupBy("property_id").applyInArrow(sizes, "n long")
    before = spark.conf.get(config.PYTHON_BATCH_BYTES)
    spark.conf.set(config.PYTHON_BATCH_BYTES, "1")
    try:
        folder = run_to_folder(spark, found, "batches-test")
        assert spark.conf.get(config.PYTHON_BATCH_BYTES).startswith("1")
    finally:
        spark.conf.set(config.PYTHON_BATCH_BYTES, before)
    assert [r.n for r in spark.read.parquet(folder).collect()] == [50]


def test_one_failing_dataset_does_not_stop_the_others(spark, tmp_path):
    good = spark.range(3)

    def broken():
        raise OSError("source unreachable")  # made-up failure

    rows = land_each({"a": good, "b": broken, "c": good}, {k: str(tmp_path / k) for k in "abc"})
    status = {name: (st, n, err) for name, st, n, err in rows}
    assert status["a"] == ("landed", 3, None) and status["c"] == ("landed", 3, None)
    assert status["b"][0] == "failed" and status["b"][1] == 0 and "unreachable" in status["b"][2]
    rows = land_each({"a": good}, {"a": str(tmp_path / "a")})
    assert spark.read.parquet(str(tmp_path / "a")).count() == 6


def test_stream_sink_rejects_batch_frames(spark, tmp_path):
    with pytest.raises(ValueError):
        start_parquet_sink(spark.range(1), str(tmp_path / "o"), str(tmp_path / "c"))


def test_continuous_transform_picks_up_new_files(spark):
    root = config.work_dir(spark, "continuous")
    d = dt.date
    _tx(spark, [(1, d(2024, 1, 1)), (2, d(2024, 1, 2))]).write.parquet(f"{root}/tx")
    _dw(spark).write.parquet(f"{root}/dw")
    from ledgerlake.streaming.transform import StreamSource, run_transform

    outputs = run_transform(spark, StreamSource(f"{root}/tx"), StreamSource(f"{root}/dw"), f"{root}/processed",
                            available_now=False)
    try:
        active = [q for q in spark.streams.active]
        assert len(active) == 3
        for q in active:
            q.processAllAvailable()
        _tx(spark, [(3, d(2024, 1, 4))]).write.mode("append").parquet(f"{root}/tx")
        for q in active:
            q.processAllAvailable()
    finally:
        for q in spark.streams.active:
            q.stop()
    days = {r.window.start.date() for r in spark.read.parquet(outputs["transactions_by_property_type"]).collect()}
    assert days == {d(2024, 1, 1), d(2024, 1, 2)}
