"""DuckDB reference SQL for the ledger of deal totals."""

RESIDENT_AMOUNT_LEDGER = """
WITH t AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS d FROM property_transactions),
 v AS (SELECT transaction_id, d, resident_id, coalesce(amount, 0) AS amount FROM t QUALIFY row_number() OVER (
         PARTITION BY transaction_id, d ORDER BY landed_at DESC, amount DESC NULLS LAST, property_id NULLS LAST, resident_id NULLS LAST,
         transaction_date NULLS LAST) = 1),
 m AS (SELECT d, resident_id, amount FROM v UNION ALL
       SELECT d, lag(resident_id) OVER w, -lag(amount) OVER w FROM v WINDOW w AS (PARTITION BY transaction_id ORDER BY d)),
 c AS (SELECT resident_id, d, sum(amount) AS change FROM m WHERE resident_id IS NOT NULL GROUP BY 1, 2 HAVING sum(amount) <> 0)
SELECT resident_id, d AS load_date, CAST(change AS DECIMAL(20, 2)),
       CAST(sum(change) OVER (PARTITION BY resident_id ORDER BY d) AS DECIMAL(20, 2)) FROM c"""
