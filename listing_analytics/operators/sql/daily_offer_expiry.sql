-- Offers after the expiry run of 2026-06-20: overdue pending offers expire, stamped at the run's midnight.
SELECT id, property_id, partner_id, price,
       CASE WHEN status IS NULL AND deadline < DATE '2026-06-20' THEN 'expired' ELSE status END AS status,
       validity, deadline, create_date,
       CASE WHEN status IS NULL AND deadline < DATE '2026-06-20' THEN TIMESTAMP '2026-06-20 00:00:00'
            ELSE write_date END AS write_date
FROM offer
