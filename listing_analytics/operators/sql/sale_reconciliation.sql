-- Sold listings with their invoice and the first issue found.
WITH sold AS (SELECT id, selling_price, invoice_id FROM property WHERE state = 'sold'),
shares AS (SELECT invoice_id, count(*) AS n FROM sold WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
SELECT s.id, s.selling_price, s.invoice_id, i.state AS invoice_state, i.move_type, i.amount_total,
       CASE WHEN s.invoice_id IS NULL THEN 'no_invoice'
            WHEN i.id IS NULL THEN 'missing_invoice'
            WHEN i.state IS DISTINCT FROM 'posted' THEN 'not_posted'
            WHEN i.move_type IS DISTINCT FROM 'out_invoice' THEN 'wrong_type'
            WHEN sh.n > 1 THEN 'shared_invoice'
            WHEN i.amount_total IS NULL OR s.selling_price IS NULL
                 OR abs(i.amount_total - s.selling_price) > 0.005 THEN 'amount_mismatch'
            ELSE 'ok' END AS issue
FROM sold s LEFT JOIN invoice i ON i.id = s.invoice_id LEFT JOIN shares sh ON sh.invoice_id = s.invoice_id
