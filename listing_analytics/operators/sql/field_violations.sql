-- Missing required values and unknown choice values in listings, offers and types.
SELECT 'property' AS table_name, id, 'name' AS column_name, 'missing' AS kind, CAST(NULL AS VARCHAR) AS value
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
UNION ALL SELECT 'property_type', id, 'name', 'missing', NULL FROM property_type WHERE name IS NULL OR regexp_matches(name, '^\s*$')
