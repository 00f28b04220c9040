-- Listing patches: outcome (with the price floor against the latest applied asking price) and values after.
WITH c AS (SELECT DISTINCT ON (seq) * FROM user_action WHERE action = 'update_property' ORDER BY seq),
e AS (
  SELECT c.*, p.id IS NOT NULL AS present, p.name AS name0, p.expected_price AS ep0, p.selling_price AS sp0,
         p.property_type_id AS type0, p.bedrooms AS bed0, p.garden AS garden0,
         list_distinct(COALESCE(c.set_fields, [])) AS f, t.id IS NOT NULL AS type_ok
  FROM c LEFT JOIN property p ON p.id = c.property_id LEFT JOIN property_type t ON t.id = c.property_type_id),
st AS (
  SELECT e.*, CASE
    WHEN role IS DISTINCT FROM 'manager' THEN 'not_authorized'
    WHEN NOT present THEN 'missing_reference'
    WHEN len(f) = 0
         OR len(list_filter(f, lambda x: x NOT IN ('name', 'expected_price', 'property_type_id', 'bedrooms', 'garden'))) > 0
         OR (list_contains(f, 'name') AND (name IS NULL OR regexp_matches(name, '^\s*$')))
         OR (list_contains(f, 'expected_price') AND expected_price IS NULL) THEN 'invalid_field'
    WHEN list_contains(f, 'property_type_id') AND property_type_id IS NOT NULL AND NOT type_ok THEN 'missing_reference'
    ELSE 'applied' END AS static_outcome
  FROM e),
ep AS (
  SELECT st.*,
    last_value(CASE WHEN static_outcome = 'applied' AND list_contains(f, 'expected_price')
                         AND NOT (sp0 IS NOT NULL AND sp0 <> 0 AND sp0 < 0.9::DOUBLE * COALESCE(expected_price, 0.0))
                    THEN struct_pack(v := expected_price) END IGNORE NULLS)
      OVER (PARTITION BY property_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS l_ep
  FROM st),
r AS (
  SELECT ep.*, CASE WHEN static_outcome <> 'applied' THEN static_outcome
    WHEN sp0 IS NOT NULL AND sp0 <> 0 AND sp0 < 0.9::DOUBLE * COALESCE(
         CASE WHEN list_contains(f, 'expected_price') THEN expected_price
              WHEN l_ep IS NULL THEN ep0 ELSE l_ep.v END, 0.0) THEN 'price_below_floor'
    ELSE 'applied' END AS outcome
  FROM ep),
s AS (
  SELECT r.*,
    last_value(CASE WHEN outcome = 'applied' AND list_contains(f, 'name') THEN struct_pack(v := name) END IGNORE NULLS) OVER win AS l_name,
    last_value(CASE WHEN outcome = 'applied' AND list_contains(f, 'expected_price') THEN struct_pack(v := expected_price) END IGNORE NULLS) OVER win AS l_ep2,
    last_value(CASE WHEN outcome = 'applied' AND list_contains(f, 'property_type_id') THEN struct_pack(v := property_type_id) END IGNORE NULLS) OVER win AS l_type,
    last_value(CASE WHEN outcome = 'applied' AND list_contains(f, 'bedrooms') THEN struct_pack(v := bedrooms) END IGNORE NULLS) OVER win AS l_bed,
    last_value(CASE WHEN outcome = 'applied' AND list_contains(f, 'garden') THEN struct_pack(v := garden) END IGNORE NULLS) OVER win AS l_garden
  FROM r WINDOW win AS (PARTITION BY property_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, property_id, outcome,
       CASE WHEN present THEN CASE WHEN l_name IS NULL THEN name0 ELSE l_name.v END END AS name,
       CASE WHEN present THEN CASE WHEN l_ep2 IS NULL THEN ep0 ELSE l_ep2.v END END AS expected_price,
       CASE WHEN present THEN CASE WHEN l_type IS NULL THEN type0 ELSE l_type.v END END AS property_type_id,
       CASE WHEN present THEN CASE WHEN l_bed IS NULL THEN bed0 ELSE l_bed.v END END AS bedrooms,
       CASE WHEN present THEN CASE WHEN l_garden IS NULL THEN garden0 ELSE l_garden.v END END AS garden
FROM s
