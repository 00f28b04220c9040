-- Deadline recomputed from validity counted from 2026-06-20.
SELECT id, validity, CAST(DATE '2026-06-20' + CAST(COALESCE(validity, 0) AS INTEGER) AS DATE) AS deadline FROM offer
