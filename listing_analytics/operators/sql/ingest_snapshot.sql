-- Rows read, kept and quarantined per snapshot table (field rules and dangling keys).
WITH bad AS (
  SELECT 'property' AS t, id FROM property
  WHERE name IS NULL OR regexp_matches(name, '^\s*$') OR expected_price IS NULL OR state IS NULL
     OR state NOT IN ('new', 'sold', 'canceled')
     OR (property_type_id IS NOT NULL AND property_type_id NOT IN (SELECT id FROM property_type))
     OR (invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoice))
  UNION
  SELECT 'offer', id FROM offer
  WHERE price IS NULL OR partner_id IS NULL OR property_id IS NULL
     OR (status IS NOT NULL AND status NOT IN ('accepted', 'refused', 'expired'))
     OR property_id NOT IN (SELECT id FROM property) OR partner_id NOT IN (SELECT id FROM partner)
  UNION
  SELECT 'property_type', id FROM property_type WHERE name IS NULL OR regexp_matches(name, '^\s*$')
),
counts AS (
  SELECT 'property_type' AS table_name, (SELECT count(*) FROM property_type) AS n UNION ALL
  SELECT 'partner', (SELECT count(*) FROM partner) UNION ALL
  SELECT 'property', (SELECT count(*) FROM property) UNION ALL
  SELECT 'offer', (SELECT count(*) FROM offer) UNION ALL
  SELECT 'invoice', (SELECT count(*) FROM invoice) UNION ALL
  SELECT 'invoice_line', (SELECT count(*) FROM invoice_line)
)
SELECT c.table_name, c.n AS rows_read, c.n - COALESCE(q.n, 0) AS rows_kept, COALESCE(q.n, 0) AS rows_quarantined
FROM counts c LEFT JOIN (SELECT t, count(*) AS n FROM bad GROUP BY t) q ON q.t = c.table_name
