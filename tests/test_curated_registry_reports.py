import pytest

from ledgerlake.plans import curated, curated_sql, registry, registry_sql, reports, reports_sql
from tests.oracle import assert_same, duck

CASES = [
    (curated.transaction_dedup, curated_sql.TRANSACTION_DEDUP),
    (curated.transaction_upsert_merge, curated_sql.TRANSACTION_UPSERT_MERGE),
    (curated.transaction_validation, curated_sql.TRANSACTION_VALIDATION),
    (curated.orphan_transactions, curated_sql.ORPHAN_TRANSACTIONS),
    (curated.curated_transactions_by_month, curated_sql.CURATED_TRANSACTIONS_BY_MONTH),
    (curated.transaction_corrections, curated_sql.TRANSACTION_CORRECTIONS),
    (registry.resident_current, registry_sql.RESIDENT_CURRENT),
    (registry.resident_history, registry_sql.RESIDENT_HISTORY),
    (registry.dwelling_current, registry_sql.DWELLING_CURRENT),
    (registry.dwelling_value_history, registry_sql.DWELLING_VALUE_HISTORY),
    (registry.condominium_name_duplicates, registry_sql.CONDOMINIUM_NAME_DUPLICATES),
    (registry.condominium_registry_clean, registry_sql.CONDOMINIUM_REGISTRY_CLEAN),
    (registry.resident_count_by_condominium, registry_sql.RESIDENT_COUNT_BY_CONDOMINIUM),
    (registry.dwelling_value_stats_by_type, registry_sql.DWELLING_VALUE_STATS_BY_TYPE),
    (registry.dwelling_value_outliers, registry_sql.DWELLING_VALUE_OUTLIERS),
    (reports.monthly_volume_by_condominium, reports_sql.MONTHLY_VOLUME_BY_CONDOMINIUM),
    (reports.condominium_path_mismatch, reports_sql.CONDOMINIUM_PATH_MISMATCH),
    (reports.top_residents_by_amount_monthly, reports_sql.TOP_RESIDENTS_BY_AMOUNT_MONTHLY),
    (reports.top_condominiums_by_amount, reports_sql.TOP_CONDOMINIUMS_BY_AMOUNT),
    (reports.running_amount_by_condominium, reports_sql.RUNNING_AMOUNT_BY_CONDOMINIUM),
    (reports.property_resale_gaps, reports_sql.PROPERTY_RESALE_GAPS),
    (reports.resident_activity_summary, reports_sql.RESIDENT_ACTIVITY_SUMMARY),
    (reports.amount_to_value_ratio, reports_sql.AMOUNT_TO_VALUE_RATIO),
    (reports.daily_distinct_residents_by_condominium, reports_sql.DAILY_DISTINCT_RESIDENTS_BY_CONDOMINIUM),
    (reports.landing_lag_stats, reports_sql.LANDING_LAG_STATS),
    (reports.resident_activity_sessions, reports_sql.RESIDENT_ACTIVITY_SESSIONS),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    lake = request.getfixturevalue(folder)
    assert_same(fn(spark, lake), duck(lake), sql)
