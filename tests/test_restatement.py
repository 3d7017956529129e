import pytest

from ledgerlake.plans import restatement, restatement_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    lake = request.getfixturevalue(folder)
    assert_same(restatement.late_data_restatement(spark, lake), duck(lake), restatement_sql.LATE_DATA_RESTATEMENT)


def test_restating_twice_changes_nothing_more(spark):
    # Made-up results: one right, one wrong, one missing, one without a value.
    rows = lambda *values: spark.sql("select * from values " + ", ".join(
        f"('m', {g}, timestamp'2024-01-01 00:00:00', timestamp'2024-01-01 01:00:00', cast({v} as decimal(20,2)))" for g, v in values)
        + " as t(metric, group_key, window_start, window_end, value)")
    published = rows(("'a'", 1), ("null", 2), ("'d'", "null"))
    complete = rows(("'a'", 1), ("null", 3), ("'c'", 4), ("'d'", "null"))
    wrong = restatement.wrong_windows(published, complete)
    assert {(r.group_key, r.published_value, r.restated_value) for r in wrong.collect()} == {(None, 2, 3), ("c", None, 4)}
    after = restatement.restated(published, wrong)
    assert after.exceptAll(complete).count() == complete.exceptAll(after).count() == 0
    assert restatement.wrong_windows(after, complete).count() == 0
