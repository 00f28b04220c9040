-- Pending offers on listings that have an accepted offer.
SELECT id, property_id, 'refused' AS status_after FROM offer o
WHERE status IS NULL
  AND property_id IN (SELECT property_id FROM offer WHERE status = 'accepted')
