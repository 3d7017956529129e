import pytest

from ledgerlake.plans import fees, fees_sql, tickets, tickets_sql
from tests.oracle import assert_same, duck

CASES = [
    (tickets.api_response_status, tickets_sql.API_RESPONSE_STATUS),
    (tickets.api_fetch_error_summary, tickets_sql.API_FETCH_ERROR_SUMMARY),
    (tickets.api_landing, tickets_sql.API_LANDING),
    (tickets.ticket_latest_state, tickets_sql.TICKET_LATEST_STATE),
    (tickets.ticket_counts_by_condominium, tickets_sql.TICKET_COUNTS_BY_CONDOMINIUM),
    (fees.fee_csv_header_check, fees_sql.FEE_CSV_HEADER_CHECK),
    (fees.fee_csv_landing, fees_sql.FEE_CSV_LANDING),
    (fees.fee_charges_quarantine, fees_sql.FEE_CHARGES_QUARANTINE),
    (fees.fee_charges_dedup, fees_sql.FEE_CHARGES_DEDUP),
    (fees.fee_totals_by_condominium_month, fees_sql.FEE_TOTALS_BY_CONDOMINIUM_MONTH),
    (fees.overdue_fees_by_property, fees_sql.OVERDUE_FEES_BY_PROPERTY),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    lake = request.getfixturevalue(folder)
    assert_same(fn(spark, lake), duck(lake), sql)
