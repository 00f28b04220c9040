-- Canceled listings cloned under id + 5e15 as new listings at 2026-06-20 12:00.
SELECT id + 5000000000000000 AS id, name, expected_price, CAST(NULL AS DOUBLE) AS selling_price, 'new' AS state,
       property_type_id, bedrooms, garden, CAST(NULL AS BIGINT) AS invoice_id,
       TIMESTAMP '2026-06-20 12:00:00' AS create_date, TIMESTAMP '2026-06-20 12:00:00' AS write_date
FROM property WHERE state = 'canceled'
