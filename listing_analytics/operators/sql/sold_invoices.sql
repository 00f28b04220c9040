-- Posted customer invoices and refunds referenced by a sold listing.
SELECT * FROM invoice i
WHERE i.state = 'posted' AND i.move_type IN ('out_invoice', 'out_refund')
  AND EXISTS (SELECT 1 FROM property p WHERE p.state = 'sold' AND p.invoice_id = i.id)
