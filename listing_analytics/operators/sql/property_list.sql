-- Listings with their type shown by name.
SELECT p.id, p.name, p.expected_price, p.selling_price, p.state, t.name AS property_type_name,
       p.bedrooms, p.garden, p.invoice_id
FROM property p LEFT JOIN property_type t ON t.id = p.property_type_id
