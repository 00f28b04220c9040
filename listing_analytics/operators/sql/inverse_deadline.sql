-- Validity derived back from the stored deadline, relative to 2026-06-20.
SELECT id, deadline,
       CAST(CASE WHEN deadline IS NOT NULL THEN date_diff('day', DATE '2026-06-20', deadline) ELSE validity END
            AS INTEGER) AS validity
FROM offer
