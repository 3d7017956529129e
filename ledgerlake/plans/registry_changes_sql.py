"""DuckDB reference SQL for the change feed of the registries."""


def _changes(table: str, key: str, columns: list[str]) -> str:
    changed = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in columns)
    return f"""
SELECT '{table}' AS table_name, coalesce(n.extracted_at, o.nxt) AS snapshot, coalesce(n.{key}, o.{key}) AS id,
       CASE WHEN o.{key} IS NULL THEN 'added' WHEN n.{key} IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.{key} IS NOT NULL AND n.{key} IS NOT NULL THEN list_filter([{changed}], lambda c: c IS NOT NULL) END AS changed_columns
FROM (SELECT DISTINCT * FROM {table}) n
FULL JOIN (SELECT d.*, t.nxt FROM (SELECT DISTINCT * FROM {table}) d JOIN (
             SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS nxt FROM (SELECT DISTINCT extracted_at FROM {table})) t
           USING (extracted_at) WHERE nxt IS NOT NULL) o ON n.{key} = o.{key} AND n.extracted_at = o.nxt
WHERE o.{key} IS NULL OR n.{key} IS NULL OR len(list_filter([{changed}], lambda c: c IS NOT NULL)) > 0"""


REGISTRY_SNAPSHOT_CHANGES = _changes("residents", "resident_id", ["name", "condominium_id", "registration_date", "email"]) + " UNION ALL " + _changes(
    "dwellings", "property_id", ["property_type", "condominium_id", "property_value"])
