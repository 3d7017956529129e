"""DuckDB reference SQL for the report plans."""

from ledgerlake.plans.metrics_sql import CURRENT_DWELLINGS_CTE, CURRENT_RESIDENTS_CTE, DEDUP_TRANSACTIONS_CTE

_BASE = f"WITH {DEDUP_TRANSACTIONS_CTE}, {CURRENT_DWELLINGS_CTE}, {CURRENT_RESIDENTS_CTE}"

MONTHLY_VOLUME_BY_CONDOMINIUM = f"""{_BASE}
SELECT d.condominium_id, (SELECT name FROM condominiums c WHERE c.condominium_id = d.condominium_id) AS condominium_name,
       CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, count(*) AS transactions,
       CAST(sum(t.amount) AS DECIMAL(20, 2)) AS total_amount
FROM dedup t JOIN cur_dw d ON t.property_id = d.property_id
WHERE t.transaction_date IS NOT NULL GROUP BY d.condominium_id, 3"""

CONDOMINIUM_PATH_MISMATCH = f"""{_BASE},
 pr AS (SELECT d.condominium_id AS p, r.condominium_id AS r
        FROM dedup t JOIN cur_dw d ON t.property_id = d.property_id JOIN cur_res r ON t.resident_id = r.resident_id),
 ids AS (SELECT p AS c FROM pr WHERE p IS NOT NULL UNION SELECT r FROM pr WHERE r IS NOT NULL)
SELECT c AS condominium_id,
       (SELECT count(*) FROM pr WHERE p = c) AS via_property,
       (SELECT count(*) FROM pr WHERE r = c) AS via_resident,
       (SELECT count(*) FROM pr WHERE p = c AND r = c) AS both
FROM ids"""

TOP_RESIDENTS_BY_AMOUNT_MONTHLY = f"""{_BASE},
 per AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, resident_id,
                CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount, count(*) AS transactions
         FROM dedup WHERE resident_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
 r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_amount DESC, resident_id) AS INTEGER) AS rank FROM per)
SELECT month, rank, resident_id, total_amount, transactions FROM r WHERE rank <= 10"""

TOP_CONDOMINIUMS_BY_AMOUNT = f"""{_BASE},
 per AS (SELECT d.condominium_id, CAST(sum(t.amount) AS DECIMAL(20, 2)) AS total_amount, count(*) AS transactions
         FROM dedup t JOIN cur_dw d ON t.property_id = d.property_id
         WHERE t.amount IS NOT NULL AND d.condominium_id IS NOT NULL GROUP BY 1),
 r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_amount DESC, condominium_id) AS INTEGER) AS rank FROM per)
SELECT rank, condominium_id, total_amount, transactions FROM r WHERE rank <= 20"""

RUNNING_AMOUNT_BY_CONDOMINIUM = f"""{_BASE},
 per AS (SELECT d.condominium_id, t.transaction_date, sum(t.amount) AS day_amount
         FROM dedup t JOIN cur_dw d ON t.property_id = d.property_id
         WHERE t.transaction_date IS NOT NULL AND t.amount IS NOT NULL GROUP BY 1, 2)
SELECT condominium_id, transaction_date, CAST(day_amount AS DECIMAL(20, 2)) AS day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY condominium_id ORDER BY transaction_date) AS DECIMAL(20, 2)) AS cumulative_amount
FROM per"""

PROPERTY_RESALE_GAPS = f"""{_BASE},
 k AS (SELECT *, lag(transaction_id) OVER w AS prev_id, lag(transaction_date) OVER w AS prev_date,
              lag(amount) OVER w AS prev_amount
       FROM dedup WHERE property_id IS NOT NULL AND transaction_date IS NOT NULL
       WINDOW w AS (PARTITION BY property_id ORDER BY transaction_date, transaction_id))
SELECT property_id, transaction_id, prev_id AS previous_transaction_id,
       CAST(transaction_date - prev_date AS INTEGER) AS days_between,
       CAST(amount - prev_amount AS DECIMAL(11, 2)) AS amount_change
FROM k WHERE prev_id IS NOT NULL"""

RESIDENT_ACTIVITY_SUMMARY = f"""{_BASE}
SELECT resident_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
       resident_id IN (SELECT resident_id FROM residents WHERE resident_id IS NOT NULL) AS registered
FROM dedup WHERE resident_id IS NOT NULL GROUP BY resident_id"""

AMOUNT_TO_VALUE_RATIO = f"""{_BASE}
SELECT t.transaction_id, t.property_id, t.amount, d.property_value,
       CASE WHEN d.property_value = 0 THEN NULL ELSE CAST(t.amount AS DOUBLE) / CAST(d.property_value AS DOUBLE) END AS ratio
FROM dedup t JOIN cur_dw d ON t.property_id = d.property_id"""

DAILY_DISTINCT_RESIDENTS_BY_CONDOMINIUM = f"""{_BASE}
SELECT d.condominium_id, t.transaction_date, count(DISTINCT t.resident_id) AS distinct_residents, count(*) AS transactions
FROM dedup t JOIN cur_dw d ON t.property_id = d.property_id
WHERE t.transaction_date IS NOT NULL AND t.resident_id IS NOT NULL GROUP BY 1, 2"""

LANDING_LAG_STATS = """
WITH l AS (SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date,
                  (epoch_us(landed_at) - epoch_us(CAST(transaction_date AS TIMESTAMP))) / 3600000000.0 AS lag
           FROM property_transactions WHERE transaction_date IS NOT NULL)
SELECT landed_date, count(*) AS rows, max(lag) AS max_lag_hours, avg(lag) AS mean_lag_hours,
       count(*) FILTER (WHERE lag > 48) AS late_rows
FROM l GROUP BY 1"""

RESIDENT_ACTIVITY_SESSIONS = f"""{_BASE},
 k AS (SELECT resident_id, CAST(transaction_date AS TIMESTAMP) AS t, amount FROM dedup
       WHERE resident_id IS NOT NULL AND transaction_date IS NOT NULL),
 g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 7 DAY THEN 1 ELSE 0 END AS new
       FROM k WINDOW w AS (PARTITION BY resident_id ORDER BY t)),
 s AS (SELECT *, sum(new) OVER (PARTITION BY resident_id ORDER BY t, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g),
 agg AS (SELECT resident_id, min(t) AS session_start, max(t) + INTERVAL 7 DAY AS session_end, count(*) AS transactions,
                CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount FROM s GROUP BY resident_id, sid)
SELECT * FROM agg WHERE session_end <= (SELECT max(t) FROM k) - INTERVAL 1 HOUR"""
