"""Reference SQL (DuckDB) for restated metrics."""

from ledgerlake.plans import metrics_sql, replay_sql

_DAILY_BY_TYPE = replay_sql.CONDOMINIUM_COUNTS_LANDING_ORDER_REPLAY.replace("condominium_id", "property_type").replace(
    "date_trunc('hour'", "date_trunc('day'").replace("window_start + INTERVAL 1 HOUR", "window_start + INTERVAL 1 DAY")

_METRICS = [
    ("amount_by_resident", "resident_id", "total_amount",
     replay_sql.HOURLY_AMOUNT_BY_RESIDENT_REPLAY, metrics_sql.HOURLY_AMOUNT_BY_RESIDENT),
    ("transactions_by_condominium", "condominium_id", "transaction_count",
     replay_sql.CONDOMINIUM_COUNTS_LANDING_ORDER_REPLAY, metrics_sql.HOURLY_TRANSACTIONS_BY_CONDOMINIUM),
    ("transactions_by_property_type", "property_type", "transaction_count",
     _DAILY_BY_TYPE, metrics_sql.DAILY_TRANSACTIONS_BY_PROPERTY_TYPE),
]

LATE_DATA_RESTATEMENT = " UNION ALL ".join(f"""
SELECT '{name}', CAST(c.{group} AS VARCHAR), c.window_start, c.window_end,
       CAST(p.{value} AS DECIMAL(20, 2)), CAST(c.{value} AS DECIMAL(20, 2))
FROM ({complete}) c LEFT JOIN (SELECT *, true AS known FROM ({published})) p
  ON c.{group} IS NOT DISTINCT FROM p.{group} AND c.window_start = p.window_start
WHERE p.known IS NULL OR c.{value} IS DISTINCT FROM p.{value}""" for name, group, value, published, complete in _METRICS)
