-- Report rows created at or after 2026-06-01 00:00 UTC (no upper bound).
WITH report AS (
  SELECT p.id, p.id AS property_id, p.name, p.create_date, p.state, p.property_type_id,
         p.expected_price, p.selling_price,
         COALESCE(o.best_offer, 0.0) AS best_offer,
         CAST(COALESCE(o.offer_count, 0) AS BIGINT) AS offer_count,
         CASE WHEN p.state = 'sold' AND p.selling_price IS NOT NULL
              THEN date_diff('microsecond', p.create_date, p.write_date) / 86400000000.0 END AS days_to_sell
  FROM property p
  LEFT JOIN (SELECT property_id, max(price) AS best_offer, count(*) AS offer_count
             FROM offer GROUP BY property_id) o ON o.property_id = p.id
)
SELECT id, name, create_date, state, best_offer, offer_count
FROM report WHERE create_date >= TIMESTAMP '2026-06-01 00:00:00'
