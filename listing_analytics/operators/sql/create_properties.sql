-- Create commands for listings, with defaults and duplicate-id checks.
WITH c AS (SELECT DISTINCT ON (seq) * FROM user_action WHERE action = 'create_property' ORDER BY seq),
e AS (SELECT c.*,
             c.new_property_id IS NULL OR p.id IS NOT NULL OR c.name IS NULL OR regexp_matches(c.name, '^\s*$')
               OR c.expected_price IS NULL AS bad_values,
             c.property_type_id IS NOT NULL AND t.id IS NULL AS bad_type
      FROM c LEFT JOIN property p ON p.id = c.new_property_id LEFT JOIN property_type t ON t.id = c.property_type_id),
w AS (SELECT new_property_id, min(seq) AS winner FROM e WHERE role = 'manager' AND NOT bad_values AND NOT bad_type
      GROUP BY new_property_id),
r AS (SELECT e.*, CASE WHEN e.role IS DISTINCT FROM 'manager' THEN 'not_authorized'
                       WHEN e.bad_values OR e.seq > w.winner THEN 'invalid_field'
                       WHEN e.bad_type THEN 'missing_reference' ELSE 'applied' END AS outcome
      FROM e LEFT JOIN w ON w.new_property_id = e.new_property_id)
SELECT seq, new_property_id AS property_id, outcome,
       CASE WHEN outcome = 'applied' THEN name END AS name,
       CASE WHEN outcome = 'applied' THEN expected_price END AS expected_price,
       CASE WHEN outcome = 'applied' THEN property_type_id END AS property_type_id,
       CAST(CASE WHEN outcome = 'applied' THEN COALESCE(bedrooms, 2) END AS INTEGER) AS bedrooms,
       CASE WHEN outcome = 'applied' THEN COALESCE(garden, false) END AS garden,
       CASE WHEN outcome = 'applied' THEN 'new' END AS state
FROM r
