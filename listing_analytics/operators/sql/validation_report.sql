-- Price-floor breaches, bad field values and dangling references in one table.
SELECT 'property' AS table_name, id, 'selling_price' AS column_name, 'price_below_floor' AS reason,
       CAST(NULL AS VARCHAR) AS detail
FROM property WHERE selling_price IS NOT NULL AND selling_price <> 0
  AND selling_price < 0.9::DOUBLE * COALESCE(expected_price, 0.0)
UNION ALL
SELECT table_name, id, column_name, 'invalid_field', kind FROM (
SELECT 'property' AS table_name, id, 'name' AS column_name, 'missing' AS kind, name AS value
  FROM property WHERE name IS NULL OR regexp_matches(name, '^\s*$')
UNION ALL SELECT 'property', id, 'expected_price', 'missing', NULL FROM property WHERE expected_price IS NULL
UNION ALL SELECT 'property', id, 'state', 'missing', NULL FROM property WHERE state IS NULL
UNION ALL SELECT 'property', id, 'state', 'unknown_value', state FROM property
  WHERE state IS NOT NULL AND state NOT IN ('new', 'sold', 'canceled')
UNION ALL SELECT 'offer', id, 'price', 'missing', NULL FROM offer WHERE price IS NULL
UNION ALL SELECT 'offer', id, 'partner_id', 'missing', NULL FROM offer WHERE partner_id IS NULL
UNION ALL SELECT 'offer', id, 'property_id', 'missing', NULL FROM offer WHERE property_id IS NULL
UNION ALL SELECT 'offer', id, 'status', 'unknown_value', status FROM offer
  WHERE status IS NOT NULL AND status NOT IN ('accepted', 'refused', 'expired')
UNION ALL SELECT 'property_type', id, 'name', 'missing', name FROM property_type WHERE name IS NULL OR regexp_matches(name, '^\s*$')
) f
UNION ALL
SELECT table_name, id, column_name, 'missing_reference', CAST(missing_id AS VARCHAR) FROM (
SELECT 'property' AS table_name, id, 'property_type_id' AS column_name, property_type_id AS missing_id
  FROM property p WHERE property_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property_type t WHERE t.id = p.property_type_id)
UNION ALL SELECT 'property', id, 'invoice_id', invoice_id FROM property p
  WHERE invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.id = p.invoice_id)
UNION ALL SELECT 'offer', id, 'property_id', property_id FROM offer o
  WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property p WHERE p.id = o.property_id)
UNION ALL SELECT 'offer', id, 'partner_id', partner_id FROM offer o
  WHERE partner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partner b WHERE b.id = o.partner_id)
) r
