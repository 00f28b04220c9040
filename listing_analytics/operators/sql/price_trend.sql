-- Median selling price of each type over three months, and against the same month a year before.
WITH sales AS (
    SELECT property_type_id, date_trunc('month', write_date)::DATE AS day, selling_price
    FROM property WHERE state = 'sold' AND selling_price > 0
), months AS (
    SELECT property_type_id, day, count(*) AS sales FROM sales GROUP BY ALL
), medians AS (
    SELECT m.property_type_id, m.day, m.sales, median(s.selling_price) AS median_price
    FROM months m JOIN sales s ON s.property_type_id IS NOT DISTINCT FROM m.property_type_id
         AND s.day BETWEEN m.day - INTERVAL 2 MONTH AND m.day
    GROUP BY ALL
)
SELECT n.property_type_id, strftime(n.day, '%Y-%m') AS month, n.sales, n.median_price, n.median_price / o.median_price AS yearly_ratio
FROM medians n LEFT JOIN medians o ON o.property_type_id IS NOT DISTINCT FROM n.property_type_id AND o.day = n.day - INTERVAL 1 YEAR
