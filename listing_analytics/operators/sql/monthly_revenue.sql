-- Invoice revenue series, or the listing series when every invoice bucket is 0.
WITH spine AS (SELECT strftime(DATE '2026-06-01' - INTERVAL (11 - i) MONTH, '%Y-%m') AS month FROM range(12) r(i)), inv AS (
  SELECT strftime(COALESCE(invoice_date, date), '%Y-%m') AS month,
         COALESCE(amount_total_signed, amount_total, 0.0) AS amount
  FROM invoice i
  WHERE i.state = 'posted' AND i.move_type IN ('out_invoice', 'out_refund')
    AND EXISTS (SELECT 1 FROM property p WHERE p.state = 'sold' AND p.invoice_id = i.id)
), lst AS (
  SELECT strftime(COALESCE(write_date, create_date), '%Y-%m') AS month, selling_price AS amount
  FROM property WHERE state = 'sold' AND selling_price > 0
),
a AS (SELECT s.month, COALESCE(sum(inv.amount), 0.0) AS revenue FROM spine s LEFT JOIN inv ON inv.month = s.month
      GROUP BY s.month),
b AS (SELECT s.month, COALESCE(sum(lst.amount), 0.0) AS revenue FROM spine s LEFT JOIN lst ON lst.month = s.month
      GROUP BY s.month),
flag AS (SELECT bool_or(revenue <> 0) AS use_invoice FROM a)
SELECT a.month, CASE WHEN flag.use_invoice THEN a.revenue ELSE b.revenue END AS revenue,
       CASE WHEN flag.use_invoice THEN 'invoice' ELSE 'listing' END AS source
FROM a JOIN b ON a.month = b.month, flag
