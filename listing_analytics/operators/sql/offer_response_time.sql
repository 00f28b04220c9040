-- Days from an offer's creation to its decision, by listing type, month and status.
SELECT p.property_type_id, strftime(o.write_date, '%Y-%m') AS month, o.status, count(*) AS offers,
       avg(epoch_us(o.write_date) - epoch_us(o.create_date)) / 86400e6 AS avg_days,
       max(epoch_us(o.write_date) - epoch_us(o.create_date)) / 86400e6 AS max_days
FROM offer o LEFT JOIN property p ON p.id = o.property_id
WHERE o.status IN ('accepted', 'refused', 'expired')
GROUP BY ALL
