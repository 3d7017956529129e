"""DuckDB reference SQL for the ticket plans."""

TICKET_OBJECTS_CTE = """ok AS (
  SELECT *, json_type(body) AS jt FROM api_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) IN ('OBJECT', 'ARRAY')),
objs AS (
  SELECT response_id, fetched_at, 0 AS pos, CAST(body AS JSON) AS o FROM ok WHERE jt = 'OBJECT'
  UNION ALL
  SELECT response_id, fetched_at, g.i AS pos, json_extract(body, '$[' || g.i || ']') AS o
  FROM ok, generate_series(0, CAST(json_array_length(body) AS BIGINT) - 1) g(i) WHERE jt = 'ARRAY'),
tickets AS (
  SELECT response_id, fetched_at, pos, CAST(o->>'id' AS BIGINT) AS id, CAST(o->>'owner' AS BIGINT) AS owner,
         o->>'label' AS label, CAST(o->>'done' AS BOOLEAN) AS done, o->>'notes' AS notes FROM objs)"""

OUTCOME_CTE = """cls AS (
  SELECT *, CASE WHEN status IS NULL THEN 'transport_error'
                 WHEN status = 200 AND json_valid(body) AND json_type(body) IN ('OBJECT', 'ARRAY') THEN 'ok'
                 WHEN status = 200 THEN 'bad_body' WHEN status = 204 THEN 'empty' ELSE 'http_error' END AS outcome
  FROM api_responses)"""

API_RESPONSE_STATUS = f"""
WITH {OUTCOME_CTE}
SELECT response_id, url, status, outcome,
       CAST(CASE WHEN outcome <> 'ok' THEN 0 WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 1 END AS INTEGER) AS objects,
       error
FROM cls"""

API_FETCH_ERROR_SUMMARY = f"""
WITH {OUTCOME_CTE},
 per AS (SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, outcome, count(*) AS requests FROM cls GROUP BY 1, 2)
SELECT fetch_date, outcome, requests, requests / sum(requests) OVER (PARTITION BY fetch_date) AS share FROM per"""

API_LANDING = f"""
WITH {TICKET_OBJECTS_CTE}
SELECT response_id, id, owner, label, done, notes FROM tickets"""

TICKET_LATEST_STATE = f"""
WITH {TICKET_OBJECTS_CTE},
 r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn,
              count(*) OVER (PARTITION BY id) AS fetch_count FROM tickets WHERE id IS NOT NULL)
SELECT id, owner, label, done, notes, fetched_at AS last_fetched_at, fetch_count FROM r WHERE rn = 1"""

TICKET_COUNTS_BY_CONDOMINIUM = f"""
WITH {TICKET_OBJECTS_CTE},
 r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
       FROM tickets WHERE id IS NOT NULL),
 cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY resident_id ORDER BY extracted_at DESC) AS rn
         FROM residents WHERE resident_id IS NOT NULL) WHERE rn = 1)
SELECT c.condominium_id, count(*) FILTER (WHERE NOT r.done) AS open_tickets, count(*) FILTER (WHERE r.done) AS closed_tickets
FROM r JOIN cur c ON r.owner = c.resident_id WHERE r.rn = 1 GROUP BY 1"""

TICKET_OPEN_PERIODS = f"""
WITH {TICKET_OBJECTS_CTE},
 s AS (SELECT id, response_id, fetched_at, arg_max(coalesce(done::VARCHAR, 'none'), pos) AS d FROM tickets WHERE id IS NOT NULL GROUP BY ALL),
 o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id) AS n FROM s WHERE d <> 'none'),
 b AS (SELECT o.* FROM o LEFT JOIN o p ON p.id = o.id AND p.n = o.n - 1 WHERE o.d = 'false' AND coalesce(p.d, 'true') = 'true')
SELECT b.id, b.response_id, b.fetched_at, c.fetched_at,
       (SELECT count(*) FROM o WHERE o.id = b.id AND o.n >= b.n AND (c.n IS NULL OR o.n < c.n))
FROM b LEFT JOIN o c ON c.id = b.id AND c.n = (SELECT min(n) FROM o WHERE o.id = b.id AND o.n > b.n AND o.d = 'true')"""
