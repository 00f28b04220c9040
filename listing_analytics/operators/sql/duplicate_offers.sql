-- Expired offers on new listings cloned as pending offers with a deadline from 2026-06-20.
SELECT o.id + 5000000000000000 AS id, o.property_id, o.partner_id, o.price, CAST(NULL AS VARCHAR) AS status,
       o.validity, CAST(DATE '2026-06-20' + CAST(COALESCE(o.validity, 0) AS INTEGER) AS DATE) AS deadline
FROM offer o WHERE o.status = 'expired' AND o.property_id IN (SELECT id FROM property WHERE state = 'new')
