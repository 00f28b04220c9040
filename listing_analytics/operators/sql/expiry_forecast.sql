-- Pending offers due from 2026-06-20 through 2026-06-27.
SELECT o.id, o.property_id, p.name AS property_name, o.price, o.deadline,
       CAST(date_diff('day', DATE '2026-06-20', o.deadline) AS INTEGER) AS days_left
FROM offer o LEFT JOIN property p ON p.id = o.property_id
WHERE o.status IS NULL AND o.deadline BETWEEN DATE '2026-06-20' AND DATE '2026-06-27'
