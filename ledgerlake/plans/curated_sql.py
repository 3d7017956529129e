"""DuckDB reference SQL for the curated-transaction plans."""

from ledgerlake.plans.metrics_sql import DEDUP_TRANSACTIONS_CTE

TRANSACTION_DEDUP = f"""
WITH {DEDUP_TRANSACTIONS_CTE}
SELECT transaction_id, property_id, resident_id, transaction_date, amount, landed_at, versions FROM dedup"""

# Applying the landing loads in order leaves the latest landed version of each id.
TRANSACTION_UPSERT_MERGE = f"""
WITH {DEDUP_TRANSACTIONS_CTE}
SELECT transaction_id, property_id, resident_id, transaction_date, amount, landed_at FROM dedup"""

TRANSACTION_VALIDATION = """
WITH kp AS (SELECT DISTINCT property_id FROM dwellings WHERE property_id IS NOT NULL),
     kr AS (SELECT DISTINCT resident_id FROM residents WHERE resident_id IS NOT NULL),
     f AS (
  SELECT t.*, list_filter([
      CASE WHEN t.property_id IS NULL THEN 'null_property_id' END,
      CASE WHEN t.resident_id IS NULL THEN 'null_resident_id' END,
      CASE WHEN t.transaction_date IS NULL THEN 'null_transaction_date' END,
      CASE WHEN t.amount IS NULL THEN 'null_amount' END,
      CASE WHEN t.property_id IS NOT NULL AND t.property_id NOT IN (SELECT property_id FROM kp) THEN 'unknown_property' END,
      CASE WHEN t.resident_id IS NOT NULL AND t.resident_id NOT IN (SELECT resident_id FROM kr) THEN 'unknown_resident' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM property_transactions t)
SELECT transaction_id, property_id, resident_id, transaction_date, amount, landed_at,
       len(reasons) = 0 AS valid, reasons FROM f"""

ORPHAN_TRANSACTIONS = f"""
WITH {DEDUP_TRANSACTIONS_CTE},
 f AS (SELECT transaction_id, property_id, resident_id,
    property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM dwellings WHERE property_id IS NOT NULL) AS np,
    resident_id IS NOT NULL AND resident_id NOT IN (SELECT resident_id FROM residents WHERE resident_id IS NOT NULL) AS nr
  FROM dedup)
SELECT transaction_id, property_id, resident_id,
       CASE WHEN np AND nr THEN 'both' WHEN np THEN 'property' ELSE 'resident' END AS missing
FROM f WHERE np OR nr"""

CURATED_TRANSACTIONS_BY_MONTH = f"""
WITH {DEDUP_TRANSACTIONS_CTE}
SELECT transaction_id, property_id, resident_id, transaction_date, amount, landed_at,
       CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM dedup"""

TRANSACTION_CORRECTIONS = f"""
WITH {DEDUP_TRANSACTIONS_CTE},
 firsts AS (SELECT * FROM (
   SELECT transaction_id, amount, landed_at,
          row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, amount ASC NULLS LAST) AS rn
   FROM property_transactions) WHERE rn = 1),
 amounts AS (SELECT transaction_id, count(*) AS versions,
                    count(DISTINCT coalesce(CAST(amount AS VARCHAR), '<none>')) AS distinct_amounts
             FROM property_transactions GROUP BY 1)
SELECT a.transaction_id, a.versions, a.distinct_amounts, f.amount AS first_amount, d.amount AS final_amount,
       CAST(d.amount - f.amount AS DECIMAL(11, 2)) AS amount_change,
       f.landed_at AS first_landed_at, d.landed_at AS final_landed_at
FROM amounts a JOIN firsts f USING (transaction_id) JOIN dedup d USING (transaction_id)
WHERE a.distinct_amounts >= 2"""
