"""DuckDB reference SQL for the registry plans.  DuckDB's ``lower`` stands in
for full case folding; the registries hold no characters where they differ."""

from ledgerlake.plans.metrics_sql import CURRENT_DWELLINGS_CTE, CURRENT_RESIDENTS_CTE

RESIDENT_CURRENT = f"""
WITH {CURRENT_RESIDENTS_CTE}
SELECT c.resident_id, c.name, c.condominium_id, c.registration_date, c.email, c.extracted_at,
       (SELECT min(extracted_at) FROM residents r WHERE r.resident_id = c.resident_id) AS first_seen
FROM cur_res c"""

RESIDENT_HISTORY = """
WITH d AS (SELECT DISTINCT * FROM residents),
 m AS (SELECT *, lag(name) OVER w AS pn, lag(condominium_id) OVER w AS pc, lag(registration_date) OVER w AS pr,
              lag(email) OVER w AS pe, row_number() OVER w AS rn
       FROM d WINDOW w AS (PARTITION BY resident_id ORDER BY extracted_at)),
 s AS (SELECT * FROM m WHERE rn = 1 OR NOT (name IS NOT DISTINCT FROM pn AND condominium_id IS NOT DISTINCT FROM pc
        AND registration_date IS NOT DISTINCT FROM pr AND email IS NOT DISTINCT FROM pe))
SELECT resident_id, name, condominium_id, registration_date, email, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY resident_id ORDER BY extracted_at) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY resident_id ORDER BY extracted_at) IS NULL AS is_current
FROM s"""

DWELLING_CURRENT = f"""
WITH {CURRENT_DWELLINGS_CTE}
SELECT property_id, property_type, lower(trim(property_type)) AS type_norm, condominium_id, property_value, extracted_at
FROM cur_dw"""

DWELLING_VALUE_HISTORY = """
WITH d AS (SELECT DISTINCT * FROM dwellings WHERE property_id IS NOT NULL),
 m AS (SELECT *, lag(property_value) OVER w AS old_value, row_number() OVER w AS rn
       FROM d WINDOW w AS (PARTITION BY property_id ORDER BY extracted_at))
SELECT property_id, extracted_at AS changed_at, old_value, property_value AS new_value,
       CASE WHEN old_value IS NULL OR property_value IS NULL OR old_value = 0 THEN NULL
            ELSE CAST((property_value - old_value) AS DOUBLE) / CAST(old_value AS DOUBLE) END AS pct_change
FROM m WHERE rn > 1 AND old_value IS DISTINCT FROM property_value"""

CONDOMINIUM_NAME_DUPLICATES = """
WITH k AS (SELECT lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS name_norm, condominium_id
           FROM condominiums WHERE name IS NOT NULL)
SELECT name_norm, list_sort(list(DISTINCT condominium_id)) AS ids, count(DISTINCT condominium_id) AS id_count
FROM k GROUP BY 1 HAVING count(DISTINCT condominium_id) >= 2"""

CONDOMINIUM_REGISTRY_CLEAN = """
WITH c AS (SELECT condominium_id, trim(regexp_replace(name, '\\s+', ' ', 'g')) AS name_clean, address,
                  trim(regexp_replace(city, '\\s+', ' ', 'g')) AS city_clean, created_date FROM condominiums),
 k AS (SELECT lower(name_clean) AS key, count(DISTINCT condominium_id) AS n FROM c WHERE name_clean IS NOT NULL GROUP BY 1)
SELECT c.condominium_id, c.name_clean, c.address, c.city_clean, c.created_date, coalesce(k.n > 1, false) AS duplicate_name
FROM c LEFT JOIN k ON lower(c.name_clean) = k.key"""

RESIDENT_COUNT_BY_CONDOMINIUM = f"""
WITH {CURRENT_RESIDENTS_CTE}
SELECT r.condominium_id, count(*) AS residents,
       r.condominium_id IS NOT NULL AND r.condominium_id IN (SELECT condominium_id FROM condominiums) AS registered
FROM cur_res r GROUP BY r.condominium_id"""

DWELLING_VALUE_STATS_BY_TYPE = f"""
WITH {CURRENT_DWELLINGS_CTE}
SELECT condominium_id, lower(trim(property_type)) AS type_norm, count(*) AS dwellings,
       min(property_value) AS min_value, max(property_value) AS max_value,
       avg(CAST(property_value AS DOUBLE)) AS avg_value
FROM cur_dw GROUP BY 1, 2"""

DWELLING_VALUE_OUTLIERS = f"""
WITH {CURRENT_DWELLINGS_CTE},
 c AS (SELECT *, lower(trim(property_type)) AS type_norm, CAST(property_value AS DOUBLE) AS v FROM cur_dw),
 s AS (SELECT condominium_id, type_norm, count(v) AS n, avg(v) AS mean, stddev_pop(v) AS sd
       FROM c WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT c.property_id, c.condominium_id, c.type_norm, c.property_value, (c.v - s.mean) / s.sd AS z_score
FROM c JOIN s ON c.condominium_id IS NOT DISTINCT FROM s.condominium_id AND c.type_norm IS NOT DISTINCT FROM s.type_norm
WHERE s.n >= 5 AND s.sd > 0 AND abs((c.v - s.mean) / s.sd) > 3"""
