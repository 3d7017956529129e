"""DuckDB reference SQL for the fee plans.  Fields are tokenised with a
regular expression over quoted and unquoted fields."""

_FIELDS = r"""list_transform(regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1),
       lambda f: CASE WHEN f = '' THEN NULL
                      WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"')
                      ELSE f END)"""

PARSED_CTE = f"""heads AS (
  SELECT file_name, line AS header, string_split(line, ';') AS names FROM fee_file_lines
  WHERE file_name LIKE '%.csv' AND line_number = 1),
 good AS (SELECT * FROM heads WHERE len(names) = 6 AND len(list_distinct(names)) = 6
          AND list_sort(names) = list_sort(['charge_id','property_id','due_date','amount','payer','status'])),
 dl AS (
  SELECT l.file_name, l.line_number, l.line, {_FIELDS} AS f, g.names
  FROM fee_file_lines l JOIN good g ON l.file_name = g.file_name
  WHERE l.line_number > 1 AND trim(l.line) <> ''),
 raw AS (
  SELECT file_name, line_number, line, len(f) AS nf,
         f[list_position(names, 'charge_id')] AS c_charge, f[list_position(names, 'property_id')] AS c_property,
         f[list_position(names, 'due_date')] AS c_due, f[list_position(names, 'amount')] AS c_amount,
         f[list_position(names, 'payer')] AS payer, f[list_position(names, 'status')] AS status
  FROM dl),
 typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(c_charge), '[+-]?[0-9]+') THEN TRY_CAST(trim(c_charge) AS BIGINT) END AS charge_id,
    CASE WHEN regexp_full_match(trim(c_property), '[+-]?[0-9]+') THEN TRY_CAST(trim(c_property) AS BIGINT) END AS property_id,
    CASE WHEN regexp_full_match(trim(c_due), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim(c_due) AS DATE) END AS due_date,
    CASE WHEN regexp_full_match(replace(trim(c_amount), ',', '.'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         THEN TRY_CAST(replace(trim(c_amount), ',', '.') AS DECIMAL(10, 2)) END AS amount
  FROM raw)"""

FEE_CSV_HEADER_CHECK = """
WITH files AS (SELECT DISTINCT file_name FROM fee_file_lines WHERE file_name LIKE '%.csv'),
 h AS (SELECT file_name, line AS header, string_split(line, ';') AS names FROM fee_file_lines
       WHERE file_name LIKE '%.csv' AND line_number = 1),
 n AS (SELECT file_name, count(*) AS data_lines FROM fee_file_lines
       WHERE file_name LIKE '%.csv' AND line_number > 1 AND trim(line) <> '' GROUP BY 1)
SELECT f.file_name, h.header,
  CASE WHEN h.header = 'charge_id;property_id;due_date;amount;payer;status' THEN 'ok'
       WHEN len(h.names) = 6 AND len(list_distinct(h.names)) = 6
            AND list_sort(h.names) = list_sort(['charge_id','property_id','due_date','amount','payer','status']) THEN 'reordered'
       ELSE 'invalid' END AS verdict,
  coalesce(n.data_lines, 0) AS data_lines
FROM files f LEFT JOIN h ON f.file_name = h.file_name LEFT JOIN n ON f.file_name = n.file_name"""

FEE_CSV_LANDING = f"""
WITH {PARSED_CTE}
SELECT file_name, charge_id, property_id, due_date, amount, payer, status FROM typed"""

FEE_CHARGES_QUARANTINE = f"""
WITH {PARSED_CTE},
 r AS (SELECT file_name, line_number, line,
   CASE WHEN nf <> 6 THEN 'field_count' WHEN charge_id IS NULL THEN 'charge_id' WHEN property_id IS NULL THEN 'property_id'
        WHEN due_date IS NULL THEN 'due_date' WHEN c_amount IS NOT NULL AND amount IS NULL THEN 'amount' END AS reason
   FROM typed)
SELECT * FROM r WHERE reason IS NOT NULL"""

DEDUP_CHARGES_CTE = f"""{PARSED_CTE},
 dedup AS (SELECT * FROM (
   SELECT *, row_number() OVER (PARTITION BY charge_id ORDER BY file_name, line_number) AS rn,
          count(*) OVER (PARTITION BY charge_id) AS copies
   FROM typed WHERE charge_id IS NOT NULL) WHERE rn = 1)"""

FEE_CHARGES_DEDUP = f"""
WITH {DEDUP_CHARGES_CTE}
SELECT charge_id, property_id, due_date, amount, payer, status, copies FROM dedup"""

FEE_TOTALS_BY_CONDOMINIUM_MONTH = f"""
WITH {DEDUP_CHARGES_CTE},
 cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY extracted_at DESC) AS rn2
         FROM dwellings WHERE property_id IS NOT NULL) WHERE rn2 = 1)
SELECT c.condominium_id, CAST(date_trunc('month', d.due_date) AS DATE) AS due_month, count(*) AS charges,
       CAST(sum(d.amount) AS DECIMAL(20, 2)) AS billed,
       CAST(coalesce(sum(d.amount) FILTER (WHERE lower(trim(d.status)) IN ('paid', 'pago')), 0) AS DECIMAL(20, 2)) AS paid_amount
FROM dedup d JOIN cur c ON d.property_id = c.property_id
WHERE d.due_date IS NOT NULL GROUP BY 1, 2"""

OVERDUE_FEES_BY_PROPERTY = f"""
WITH {DEDUP_CHARGES_CTE}
SELECT property_id, count(*) AS overdue_charges, CAST(sum(amount) AS DECIMAL(20, 2)) AS overdue_amount,
       min(due_date) AS oldest_due_date
FROM dedup
WHERE property_id IS NOT NULL AND (status IS NULL OR lower(trim(status)) NOT IN ('paid', 'pago', 'cancelled'))
  AND due_date < DATE '2024-08-01'
GROUP BY 1"""

FEE_FOLDER_TYPE_REPORT = """
WITH h AS (SELECT file_name, string_split(line, ';') AS names FROM fee_file_lines WHERE file_name LIKE '%.csv' AND line_number = 1),
 f AS (SELECT file_name, line_number, regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS fields
       FROM fee_file_lines WHERE file_name LIKE '%.csv' AND line_number > 1 AND trim(line) <> ''),
 c AS (SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS i FROM h),
 v AS (SELECT c.file_name, column_name, CASE WHEN fields[i] LIKE '"%"' THEN replace(fields[i][2:-2], '""', '"') ELSE fields[i] END AS v
       FROM c LEFT JOIN f ON f.file_name = c.file_name),
 k AS (SELECT file_name, column_name, CASE WHEN coalesce(v, '') = '' THEN NULL
          WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 'i'
          WHEN regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?') THEN 'n'
          WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL THEN 'd' ELSE 't' END AS k FROM v),
 n AS (SELECT file_name, column_name, count(*) FILTER (k = 'i') AS i, count(*) FILTER (k = 'n') AS n, count(*) FILTER (k = 'd') AS d,
              count(*) FILTER (k = 't') AS t FROM k GROUP BY 1, 2),
 s AS (SELECT *, sum(i) OVER w AS fi, sum(n) OVER w AS fn, sum(d) OVER w AS fd, sum(t) OVER w AS ft FROM n WINDOW w AS (PARTITION BY column_name))
SELECT file_name, column_name, i, n, d, t,
       CASE WHEN i + n + d + t = 0 THEN NULL WHEN n + d + t = 0 THEN 'bigint' WHEN d + t = 0 THEN 'double' WHEN i + n + t = 0 THEN 'date' ELSE 'string' END,
       CASE WHEN fi + fn + fd + ft = 0 THEN NULL WHEN fn + fd + ft = 0 THEN 'bigint' WHEN fd + ft = 0 THEN 'double'
            WHEN fi + fn + ft = 0 THEN 'date' ELSE 'string' END FROM s"""
