-- New offers per UTC day of creation and listing type.
SELECT CAST(o.create_date AS DATE) AS day, p.property_type_id, count(*) AS new_offers
FROM offer o LEFT JOIN property p ON p.id = o.property_id
GROUP BY 1, 2
