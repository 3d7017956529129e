"""DuckDB reference SQL for the landing plans."""

from ledgerlake.plans.fees_sql import PARSED_CTE
from ledgerlake.plans.tickets_sql import TICKET_OBJECTS_CTE

INGEST_JOB = f"""
WITH {TICKET_OBJECTS_CTE}, {PARSED_CTE}
SELECT 'api_data' AS dataset, 'landed' AS status, (SELECT count(*) FROM tickets) AS rows_written, NULL AS error
UNION ALL SELECT 'csv_data', 'landed', (SELECT count(*) FROM typed), NULL
UNION ALL SELECT 'condominiums', 'landed', (SELECT count(*) FROM condominiums), NULL
UNION ALL SELECT 'residents', 'landed', (SELECT count(*) FROM residents), NULL
UNION ALL SELECT 'dwellings', 'landed', (SELECT count(*) FROM dwellings), NULL
UNION ALL SELECT 'property_transactions', 'landed', (SELECT count(*) FROM property_transactions), NULL"""

REGISTRY_TABLES_LANDING = """
SELECT 'condominiums' AS table_name, (SELECT count(*) FROM condominiums) AS rows_written, true AS landed
UNION ALL SELECT 'residents', (SELECT count(*) FROM residents), true
UNION ALL SELECT 'dwellings', (SELECT count(*) FROM dwellings), true
UNION ALL SELECT 'property_transactions', (SELECT count(*) FROM property_transactions), true"""

APPEND_LANDING = """
SELECT * FROM property_transactions UNION ALL SELECT * FROM property_transactions"""

RAW_ZONE_SCHEMA = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type = 'DATE' THEN 'date' WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            WHEN data_type LIKE 'DECIMAL%' THEN lower(data_type) ELSE lower(data_type) END AS data_type,
       true AS nullable
FROM information_schema.columns
WHERE table_name IN ('condominiums', 'residents', 'dwellings', 'property_transactions')"""


def _dup(t: str, key: str) -> str:
    return f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(DISTINCT {key}) FROM {t}) AS distinct_keys,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {t}) WHERE {key} IS NOT NULL
                              GROUP BY 1 HAVING count(*) >= 2)) AS conflicting_keys"""


INGEST_DUPLICATION_REPORT = "\nUNION ALL\n".join([
    _dup("condominiums", "condominium_id"), _dup("residents", "resident_id"),
    _dup("dwellings", "property_id"), _dup("property_transactions", "transaction_id"),
])
