-- Types with the number of listings using each.
SELECT t.id, t.name, (SELECT count(*) FROM property p WHERE p.property_type_id = t.id) AS listing_count
FROM property_type t
