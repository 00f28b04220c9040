-- Every listing with each of its offers, plus listings with none.
SELECT p.id AS property_id, p.state, p.expected_price, o.id AS offer_id, o.partner_id, o.price, o.status
FROM property p LEFT JOIN offer o ON o.property_id = p.id
