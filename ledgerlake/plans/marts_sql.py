"""Reference SQL (DuckDB) for the tables in ``marts``."""

from ledgerlake.plans.curated_sql import TRANSACTION_DEDUP
from ledgerlake.plans.fees_sql import OVERDUE_FEES_BY_PROPERTY
from ledgerlake.plans.tickets_sql import TICKET_COUNTS_BY_CONDOMINIUM

CONDOMINIUM_SCORECARD = f"""
WITH deals AS ({TRANSACTION_DEDUP}), fees AS ({OVERDUE_FEES_BY_PROPERTY}), tickets AS ({TICKET_COUNTS_BY_CONDOMINIUM}),
homes AS (SELECT DISTINCT property_id, condominium_id
          FROM (SELECT *, max(extracted_at) OVER (PARTITION BY property_id) AS latest FROM dwellings)
          WHERE extracted_at = latest),
people AS (SELECT DISTINCT resident_id, condominium_id
           FROM (SELECT *, max(extracted_at) OVER (PARTITION BY resident_id) AS latest FROM residents)
           WHERE extracted_at = latest)
SELECT c.condominium_id, c.name,
  (SELECT count(*) FROM homes h WHERE h.condominium_id = c.condominium_id),
  (SELECT count(*) FROM people p WHERE p.condominium_id = c.condominium_id),
  (SELECT count(*) FROM deals d JOIN homes h USING (property_id) WHERE h.condominium_id = c.condominium_id),
  (SELECT coalesce(sum(d.amount), 0) FROM deals d JOIN homes h USING (property_id) WHERE h.condominium_id = c.condominium_id),
  (SELECT coalesce(sum(f.overdue_amount), 0) FROM fees f JOIN homes h USING (property_id) WHERE h.condominium_id = c.condominium_id),
  (SELECT coalesce(sum(t.open_tickets), 0)::BIGINT FROM tickets t WHERE t.condominium_id = c.condominium_id)
FROM condominiums c
"""

DEAL_FACTS_AS_OF = f"""
WITH deals AS (SELECT *, (transaction_date + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS day_end FROM ({TRANSACTION_DEDUP})),
d AS (SELECT DISTINCT property_id, extracted_at::TIMESTAMPTZ AS at, property_type, property_value, condominium_id FROM dwellings),
r AS (SELECT DISTINCT resident_id, extracted_at::TIMESTAMPTZ AS at, condominium_id FROM residents)
SELECT t.transaction_id, t.transaction_date, t.amount, t.property_id, d.property_type, d.property_value, d.condominium_id, d.at,
       t.resident_id, r.condominium_id, r.at
FROM deals t
LEFT JOIN d ON d.property_id = t.property_id
  AND d.at = (SELECT max(x.at) FROM d x WHERE x.property_id = t.property_id AND x.at < t.day_end)
LEFT JOIN r ON r.resident_id = t.resident_id
  AND r.at = (SELECT max(x.at) FROM r x WHERE x.resident_id = t.resident_id AND x.at < t.day_end)
"""
