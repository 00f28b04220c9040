-- Signed sale-invoice revenue in each of the twelve months up to 2026-06.
WITH spine AS (SELECT strftime(DATE '2026-06-01' - INTERVAL (11 - i) MONTH, '%Y-%m') AS month FROM range(12) r(i)), inv AS (
  SELECT strftime(COALESCE(invoice_date, date), '%Y-%m') AS month,
         COALESCE(amount_total_signed, amount_total, 0.0) AS amount
  FROM invoice i
  WHERE i.state = 'posted' AND i.move_type IN ('out_invoice', 'out_refund')
    AND EXISTS (SELECT 1 FROM property p WHERE p.state = 'sold' AND p.invoice_id = i.id)
)
SELECT s.month, COALESCE(sum(inv.amount), 0.0) AS revenue
FROM spine s LEFT JOIN inv ON inv.month = s.month GROUP BY s.month
