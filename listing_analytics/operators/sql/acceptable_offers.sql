-- Pending offers on unsold listings passing the 90% floor, ranked per listing.
SELECT o.id, o.property_id, o.partner_id, o.price, p.expected_price,
       row_number() OVER (PARTITION BY o.property_id ORDER BY o.price DESC, o.id) AS rank
FROM offer o JOIN property p ON p.id = o.property_id
WHERE o.status IS NULL AND p.state IS DISTINCT FROM 'sold'
  AND (o.price = 0 OR NOT (o.price < 0.9::DOUBLE * COALESCE(p.expected_price, 0.0)))
