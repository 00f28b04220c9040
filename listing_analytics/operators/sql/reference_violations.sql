-- Non-null keys that match no parent row.
SELECT 'property' AS table_name, id, 'property_type_id' AS column_name, property_type_id AS missing_id
  FROM property p WHERE property_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property_type t WHERE t.id = p.property_type_id)
UNION ALL SELECT 'property', id, 'invoice_id', invoice_id FROM property p
  WHERE invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.id = p.invoice_id)
UNION ALL SELECT 'offer', id, 'property_id', property_id FROM offer o
  WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property p WHERE p.id = o.property_id)
UNION ALL SELECT 'offer', id, 'partner_id', partner_id FROM offer o
  WHERE partner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partner b WHERE b.id = o.partner_id)
