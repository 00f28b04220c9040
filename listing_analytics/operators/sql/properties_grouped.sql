-- Listings by type and state with count and numeric sums.
SELECT property_type_id, state, count(*) AS rows,
       COALESCE(sum(expected_price), 0.0) AS expected_price, COALESCE(sum(selling_price), 0.0) AS selling_price,
       CAST(COALESCE(sum(bedrooms), 0) AS BIGINT) AS bedrooms
FROM property GROUP BY property_type_id, state
