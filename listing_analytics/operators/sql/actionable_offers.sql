-- Pending offers on existing listings that are not sold.
SELECT o.id, o.property_id, o.partner_id, o.price, o.deadline
FROM offer o JOIN property p ON p.id = o.property_id
WHERE o.status IS NULL AND p.state IS DISTINCT FROM 'sold'
