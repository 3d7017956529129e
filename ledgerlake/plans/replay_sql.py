"""DuckDB reference SQL for the landing-order replays."""

_MARKED = """rows AS (
  SELECT *, CAST(transaction_date AS TIMESTAMP) AS et, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS d,
         date_trunc('hour', CAST(transaction_date AS TIMESTAMP)) + INTERVAL 1 HOUR AS wend
  FROM property_transactions WHERE transaction_date IS NOT NULL),
 days AS (SELECT d, max(et) AS m FROM rows GROUP BY d),
 wm AS (SELECT a.d, (SELECT max(b.m) FROM days b WHERE b.d < a.d) - INTERVAL 1 HOUR AS w FROM days a),
 marked AS (SELECT r.*, wm.w, wm.w IS NOT NULL AND r.wend <= wm.w AS late FROM rows r JOIN wm ON r.d = wm.d)"""

LATE_TRANSACTION_DROPS = f"""
WITH {_MARKED}
SELECT transaction_id, resident_id, transaction_date, landed_at, w AS watermark FROM marked WHERE late"""

HOURLY_AMOUNT_BY_RESIDENT_REPLAY = f"""
WITH {_MARKED}
SELECT resident_id, wend - INTERVAL 1 HOUR AS window_start, wend AS window_end,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
FROM marked WHERE NOT late
GROUP BY 1, 2, 3
HAVING wend <= (SELECT max(et) FROM rows) - INTERVAL 1 HOUR"""

# Facts arrive by UTC landing day and dwellings by UTC extraction day.  The
# watermark before a day is the latest fact event time of earlier days minus
# one hour.  The join drops facts at or before the watermark of their arrival;
# the aggregate drops pairs whose window closed by the day the pair formed.
CONDOMINIUM_COUNTS_LANDING_ORDER_REPLAY = """
WITH f AS (SELECT *, CAST(transaction_date AS TIMESTAMP) AS et, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS d
           FROM property_transactions WHERE transaction_date IS NOT NULL),
 dw AS (SELECT *, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS d FROM dwellings),
 days AS (SELECT d FROM f UNION SELECT d FROM dw),
 fmax AS (SELECT d, max(et) AS m FROM f GROUP BY d),
 wm AS (SELECT days.d, (SELECT max(m) FROM fmax WHERE fmax.d < days.d) - INTERVAL 1 HOUR AS w FROM days),
 fk AS (SELECT f.* FROM f JOIN wm ON f.d = wm.d WHERE wm.w IS NULL OR f.et > wm.w),
 pairs AS (SELECT dw.condominium_id, date_trunc('hour', fk.et) AS window_start, greatest(fk.d, dw.d) AS pd, fk.transaction_id
           FROM fk JOIN dw ON fk.property_id = dw.property_id),
 kept AS (SELECT p.* FROM pairs p JOIN wm ON p.pd = wm.d WHERE wm.w IS NULL OR p.window_start + INTERVAL 1 HOUR > wm.w)
SELECT condominium_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(transaction_id) AS transaction_count
FROM kept GROUP BY 1, 2, 3
HAVING window_start + INTERVAL 1 HOUR <= (SELECT max(et) FROM f) - INTERVAL 1 HOUR"""
