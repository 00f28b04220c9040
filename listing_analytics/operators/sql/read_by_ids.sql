-- Name, state and selling price of listings with an accepted offer.
SELECT id, name, state, selling_price FROM property
WHERE id IN (SELECT property_id FROM offer WHERE status = 'accepted')
