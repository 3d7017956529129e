"""DuckDB reference SQL for the streaming jobs' summaries."""

from ledgerlake.plans.landing_sql import INGEST_JOB
from ledgerlake.plans.metrics_sql import (
    DAILY_TRANSACTIONS_BY_PROPERTY_TYPE,
    DAILY_TRANSACTIONS_BY_PROPERTY_TYPE_BATCH,
    HOURLY_AMOUNT_BY_RESIDENT,
    HOURLY_AMOUNT_BY_RESIDENT_BATCH,
    HOURLY_TRANSACTIONS_BY_CONDOMINIUM,
    HOURLY_TRANSACTIONS_BY_CONDOMINIUM_BATCH,
)

TRANSFORM_JOB = f"""
SELECT 'transactions_by_condominium' AS sink, count(*) AS row_count,
       CAST(sum(transaction_count) AS DECIMAL(38, 2)) AS value_total FROM ({HOURLY_TRANSACTIONS_BY_CONDOMINIUM}) a
UNION ALL
SELECT 'amount_by_resident', count(*), CAST(sum(total_amount) AS DECIMAL(38, 2)) FROM ({HOURLY_AMOUNT_BY_RESIDENT}) b
UNION ALL
SELECT 'transactions_by_property_type', count(*), CAST(sum(transaction_count) AS DECIMAL(38, 2))
FROM ({DAILY_TRANSACTIONS_BY_PROPERTY_TYPE}) c"""

READ_BACK_JOB = f"""
SELECT 'transactions_by_condominium' AS sink, count(*) AS rows_seen, true AS schema_ok
FROM ({HOURLY_TRANSACTIONS_BY_CONDOMINIUM}) a
UNION ALL SELECT 'amount_by_resident', count(*), true FROM ({HOURLY_AMOUNT_BY_RESIDENT}) b
UNION ALL SELECT 'transactions_by_property_type', count(*), true FROM ({DAILY_TRANSACTIONS_BY_PROPERTY_TYPE}) c"""

RESULT_INTEGRITY_CHECK = f"""
SELECT 'transactions_by_condominium' AS sink, count(*) AS streamed_rows, count(*) AS expected_rows,
       0 AS missing, 0 AS extra, 0 AS different FROM ({HOURLY_TRANSACTIONS_BY_CONDOMINIUM}) a
UNION ALL SELECT 'amount_by_resident', count(*), count(*), 0, 0, 0 FROM ({HOURLY_AMOUNT_BY_RESIDENT}) b
UNION ALL SELECT 'transactions_by_property_type', count(*), count(*), 0, 0, 0 FROM ({DAILY_TRANSACTIONS_BY_PROPERTY_TYPE}) c"""

STAGED_TRANSACTIONS_STREAM_LANDING = "SELECT * FROM property_transactions"

TRANSACTION_STREAM_SCAN = """
SELECT *, CAST(transaction_date AS TIMESTAMP) AS event_time FROM property_transactions"""

TRANSACTION_DWELLING_JOIN = """
SELECT t.property_id, t.transaction_id, t.resident_id, t.transaction_date, t.amount, t.landed_at,
       d.property_type, d.condominium_id, d.property_value, d.extracted_at
FROM property_transactions t JOIN dwellings d ON t.property_id = d.property_id"""


NIGHTLY_REFRESH = f"""
WITH t AS ({TRANSFORM_JOB})
SELECT 'ingest' AS stage, true AS ok,
       (SELECT rows_written FROM (SELECT sum(rows_written) AS rows_written FROM ({INGEST_JOB}) i)) AS rows
UNION ALL SELECT 'transform', true, (SELECT sum(row_count) FROM t)
UNION ALL SELECT 'read_back', true, (SELECT sum(row_count) FROM t)
UNION ALL SELECT 'integrity', true, 0"""


def _long(metric: str, group: str, value: str, batch: str) -> str:
    return (f"SELECT '{metric}' AS metric, CAST({group} AS VARCHAR) AS group_key, window_start, window_end, "
            f"CAST({value} AS DECIMAL(20, 2)) AS value FROM ({batch})")


ALL_WINDOWS = " UNION ALL ".join([
    _long("transactions_by_condominium", "condominium_id", "transaction_count", HOURLY_TRANSACTIONS_BY_CONDOMINIUM_BATCH),
    _long("amount_by_resident", "resident_id", "total_amount", HOURLY_AMOUNT_BY_RESIDENT_BATCH),
    _long("transactions_by_property_type", "property_type", "transaction_count", DAILY_TRANSACTIONS_BY_PROPERTY_TYPE_BATCH)])

OPEN_WINDOW_REPORT = f"""
SELECT * FROM ({ALL_WINDOWS})
WHERE window_end > (SELECT max(CAST(transaction_date AS TIMESTAMP)) - INTERVAL 1 HOUR FROM property_transactions)"""

UNREGISTERED_DWELLING_ALERTS = """
WITH f AS (SELECT property_id, min(landed_at) AS first, min(landed_at) + INTERVAL 720 HOUR AS due
           FROM property_transactions WHERE property_id IS NOT NULL GROUP BY 1)
SELECT property_id, first, due, (SELECT count(DISTINCT transaction_id) FROM property_transactions t WHERE t.property_id = f.property_id AND landed_at <= due)
FROM f WHERE due <= (SELECT max(landed_at) FROM property_transactions)
  AND NOT EXISTS (SELECT 1 FROM dwellings d WHERE d.property_id = f.property_id AND extracted_at <= due)"""
