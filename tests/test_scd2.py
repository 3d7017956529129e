import pytest
from pyspark.sql import functions as F

from ledgerlake import config
from ledgerlake.operators import merge
from ledgerlake.plans import registry
from tests.oracle import rows_of_spark


def test_applying_loads_one_by_one_equals_the_full_history(spark, odd, tmp_path):
    residents = spark.read.parquet(f"{odd}/residents.parquet")
    times = [r.extracted_at for r in residents.select("extracted_at").distinct().orderBy("extracted_at").collect()][:5]
    subset = residents.where(F.col("extracted_at").isin(times))
    lake, root = str(tmp_path), config.work_dir(spark, "history-test")
    subset.write.parquet(f"{lake}/residents.parquet")
    for i, t in enumerate(times):
        load = subset.where(F.col("extracted_at") == t)
        assert registry.extend_resident_history(spark, load, root) == i + 1
    assert registry.extend_resident_history(spark, subset, root) == len(times)  # nothing new
    stored = merge.read_current(spark, root, registry.RESIDENT_HISTORY_SCHEMA)
    assert rows_of_spark(stored) == rows_of_spark(registry.resident_history(spark, lake))


def test_a_load_closes_only_the_versions_it_changes(spark):
    root = config.work_dir(spark, "history-test")
    # Made-up residents: 1 changes, 2 stays, 3 is missing from the second load, 4 is new.
    rows = "select id resident_id, n name, 1L condominium_id, date'2024-01-01' registration_date, null email, timestamp'{}' extracted_at from values {} as t(id, n)"
    first = spark.sql(rows.format("2024-01-07", "(1L, 'a'), (2L, null), (3L, 'c')"))
    second = spark.sql(rows.format("2024-01-14", "(1L, 'b'), (2L, null), (4L, 'd')"))
    registry.extend_resident_history(spark, first, root)
    registry.extend_resident_history(spark, second, root)
    history = merge.read_current(spark, root, registry.RESIDENT_HISTORY_SCHEMA)
    found = history.selectExpr("resident_id", "name", "day(valid_from)", "day(valid_to)", "is_current").collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, "a", 7, 14, False), (1, "b", 14, None, True), (2, None, 7, None, True), (3, "c", 7, None, True), (4, "d", 14, None, True)]
    with pytest.raises(ValueError, match="older than the history"):
        registry.extend_resident_history(spark, spark.sql(rows.format("2024-01-10", "(1L, 'x')")), root)
