-- Sales of the same type at a similar asking price, for each listing for sale.
SELECT l.id, count(s.id) AS sales, avg(s.selling_price / s.expected_price) AS avg_price_ratio,
       avg(epoch_us(s.write_date) - epoch_us(s.create_date)) / 86400e6 AS avg_days_to_sell
FROM (SELECT *, row_number() OVER () AS r FROM property WHERE state = 'new' AND expected_price > 0) l
LEFT JOIN property s ON s.state = 'sold' AND s.selling_price > 0 AND s.property_type_id = l.property_type_id
     AND s.expected_price >= 0.8::DOUBLE * l.expected_price AND s.expected_price <= 1.2::DOUBLE * l.expected_price
GROUP BY l.id, l.r
