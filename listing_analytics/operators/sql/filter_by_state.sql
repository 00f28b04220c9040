-- Listings whose state is exactly new or canceled.
SELECT id, name, state FROM property WHERE state IN ('new', 'canceled')
