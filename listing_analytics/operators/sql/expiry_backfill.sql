-- Offers expired by the daily runs of 2026-06-01 .. 2026-06-30, with the run that expired each.
SELECT id, deadline, CAST(greatest(DATE '2026-06-01', deadline + 1) AS DATE) AS expired_on
FROM offer WHERE status IS NULL AND deadline IS NOT NULL AND deadline < DATE '2026-06-30'
