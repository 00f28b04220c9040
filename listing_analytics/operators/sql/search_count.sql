-- Listings sold this month (write_date at or after 2026-06-01 00:00 UTC).
SELECT count(*) AS count FROM property
WHERE state = 'sold' AND write_date >= TIMESTAMP '2026-06-01 00:00:00'
