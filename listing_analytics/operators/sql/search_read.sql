-- Pending offers whose deadline is before 2026-06-20.
SELECT id, property_id, deadline FROM offer WHERE status IS NULL AND deadline < DATE '2026-06-20'
