-- Offers with listing and buyer names.
SELECT o.id, o.property_id, p.name AS property_name, o.partner_id, b.name AS partner_name, o.price, o.status,
       o.deadline
FROM offer o LEFT JOIN property p ON p.id = o.property_id LEFT JOIN partner b ON b.id = o.partner_id
