"""DuckDB reference SQL for the windowed metrics, over views named after the
raw tables.  Event times are naive UTC timestamps.  Streamed results keep only
windows that end at or before the latest event time minus one hour."""

_TX = """tx AS (SELECT *, CAST(transaction_date AS TIMESTAMP) AS et
             FROM property_transactions WHERE transaction_date IS NOT NULL)"""
_CLOSED = "<= (SELECT max(et) FROM tx) - INTERVAL 1 HOUR"

HOURLY_TRANSACTIONS_BY_CONDOMINIUM_BATCH = f"""
WITH {_TX}
SELECT d.condominium_id, date_trunc('hour', et) AS window_start,
       date_trunc('hour', et) + INTERVAL 1 HOUR AS window_end,
       count(tx.transaction_id) AS transaction_count
FROM tx JOIN dwellings d ON tx.property_id = d.property_id
GROUP BY 1, 2, 3"""

HOURLY_TRANSACTIONS_BY_CONDOMINIUM = f"""
SELECT * FROM ({HOURLY_TRANSACTIONS_BY_CONDOMINIUM_BATCH}) r
WHERE window_end {_CLOSED.replace('FROM tx', 'FROM (SELECT CAST(transaction_date AS TIMESTAMP) AS et FROM property_transactions)')}"""

HOURLY_AMOUNT_BY_RESIDENT_BATCH = f"""
WITH {_TX}
SELECT resident_id, date_trunc('hour', et) AS window_start,
       date_trunc('hour', et) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
FROM tx GROUP BY 1, 2, 3"""

HOURLY_AMOUNT_BY_RESIDENT = f"""
SELECT * FROM ({HOURLY_AMOUNT_BY_RESIDENT_BATCH}) r
WHERE window_end {_CLOSED.replace('FROM tx', 'FROM (SELECT CAST(transaction_date AS TIMESTAMP) AS et FROM property_transactions)')}"""

DAILY_TRANSACTIONS_BY_PROPERTY_TYPE_BATCH = f"""
WITH {_TX}
SELECT date_trunc('day', et) AS window_start,
       date_trunc('day', et) + INTERVAL 1 DAY AS window_end,
       d.property_type, count(tx.transaction_id) AS transaction_count
FROM tx JOIN dwellings d ON tx.property_id = d.property_id
GROUP BY 1, 2, 3"""

DAILY_TRANSACTIONS_BY_PROPERTY_TYPE = f"""
SELECT * FROM ({DAILY_TRANSACTIONS_BY_PROPERTY_TYPE_BATCH}) r
WHERE window_end {_CLOSED.replace('FROM tx', 'FROM (SELECT CAST(transaction_date AS TIMESTAMP) AS et FROM property_transactions)')}"""

# A static snapshot gives the same rows as the stream-stream join when both
# tables arrive in one batch.
HOURLY_TRANSACTIONS_BY_CONDOMINIUM_SNAPSHOT = HOURLY_TRANSACTIONS_BY_CONDOMINIUM

SLIDING_WEEKLY_AMOUNT_BY_CONDOMINIUM = f"""
WITH {_TX},
pairs AS (SELECT d.condominium_id, tx.et, tx.amount
          FROM tx JOIN dwellings d ON tx.property_id = d.property_id),
starts AS (SELECT p.*, date_trunc('day', p.et) - INTERVAL (k) DAY AS window_start
           FROM pairs p, range(0, 7) r(k))
SELECT condominium_id, window_start, window_start + INTERVAL 7 DAY AS window_end,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
FROM starts
GROUP BY 1, 2, 3
HAVING window_start + INTERVAL 7 DAY <= (SELECT max(et) FROM tx) - INTERVAL 1 HOUR"""

# Curated: latest landed version per deal, current version per dwelling.
DEDUP_TRANSACTIONS_CTE = """dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
        ORDER BY landed_at DESC, amount DESC NULLS LAST, property_id ASC NULLS LAST,
                 resident_id ASC NULLS LAST, transaction_date ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY transaction_id) AS versions
    FROM property_transactions) WHERE rn = 1)"""

CURRENT_DWELLINGS_CTE = """cur_dw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY extracted_at DESC) AS rn
    FROM dwellings WHERE property_id IS NOT NULL) WHERE rn = 1)"""

CURRENT_RESIDENTS_CTE = """cur_res AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resident_id ORDER BY extracted_at DESC) AS rn
    FROM residents WHERE resident_id IS NOT NULL) WHERE rn = 1)"""

HOURLY_TRANSACTIONS_BY_CONDOMINIUM_CURATED = f"""
WITH {DEDUP_TRANSACTIONS_CTE}, {CURRENT_DWELLINGS_CTE}
SELECT c.condominium_id, date_trunc('hour', CAST(t.transaction_date AS TIMESTAMP)) AS window_start,
       date_trunc('hour', CAST(t.transaction_date AS TIMESTAMP)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS transaction_count
FROM dedup t JOIN cur_dw c ON t.property_id = c.property_id
WHERE t.transaction_date IS NOT NULL
GROUP BY 1, 2, 3"""
