import pytest

from ledgerlake.plans import metrics, metrics_sql
from tests.oracle import assert_same, duck

CASES = [
    (metrics.hourly_transactions_by_condominium, metrics_sql.HOURLY_TRANSACTIONS_BY_CONDOMINIUM),
    (metrics.hourly_amount_by_resident, metrics_sql.HOURLY_AMOUNT_BY_RESIDENT),
    (metrics.daily_transactions_by_property_type, metrics_sql.DAILY_TRANSACTIONS_BY_PROPERTY_TYPE),
    (metrics.hourly_transactions_by_condominium_batch, metrics_sql.HOURLY_TRANSACTIONS_BY_CONDOMINIUM_BATCH),
    (metrics.hourly_amount_by_resident_batch, metrics_sql.HOURLY_AMOUNT_BY_RESIDENT_BATCH),
    (metrics.daily_transactions_by_property_type_batch, metrics_sql.DAILY_TRANSACTIONS_BY_PROPERTY_TYPE_BATCH),
    (metrics.hourly_transactions_by_condominium_snapshot, metrics_sql.HOURLY_TRANSACTIONS_BY_CONDOMINIUM_SNAPSHOT),
    (metrics.hourly_transactions_by_condominium_curated, metrics_sql.HOURLY_TRANSACTIONS_BY_CONDOMINIUM_CURATED),
    (metrics.sliding_weekly_amount_by_condominium, metrics_sql.SLIDING_WEEKLY_AMOUNT_BY_CONDOMINIUM),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_metric_matches_reference_sql(spark, request, folder, fn, sql):
    lake = request.getfixturevalue(folder)
    assert_same(fn(spark, lake), duck(lake), sql)
