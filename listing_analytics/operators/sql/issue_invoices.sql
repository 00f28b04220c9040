-- One posted invoice per accepted offer on an existing listing without an invoice.
SELECT -o.id AS id, o.partner_id, 'posted' AS state, 'out_invoice' AS move_type,
       DATE '2026-06-20' AS invoice_date, DATE '2026-06-20' AS date, o.price AS amount_total,
       o.price AS amount_total_signed, 'Sale of ' || COALESCE(p.name, '') AS line_name
FROM offer o JOIN property p ON p.id = o.property_id
WHERE o.status = 'accepted' AND p.invoice_id IS NULL
