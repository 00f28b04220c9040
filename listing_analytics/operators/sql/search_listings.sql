-- Listings whose name contains 'villa', ignoring case.
SELECT id, name, state, property_type_id FROM property WHERE contains(lower(name), 'villa')
