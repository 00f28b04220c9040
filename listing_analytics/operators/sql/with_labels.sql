-- Each offer's listing, buyer and listing-type names.
SELECT o.id, p.name AS property_name, b.name AS partner_name, t.name AS type_name
FROM offer o
LEFT JOIN property p ON p.id = o.property_id
LEFT JOIN partner b ON b.id = o.partner_id
LEFT JOIN property_type t ON t.id = p.property_type_id
