-- Priced sales by listing type: count and mean price, ranked by count.
SELECT property_type_id, count(*) AS count, avg(selling_price) AS avg_selling_price,
       row_number() OVER (ORDER BY count(*) DESC, property_type_id NULLS LAST) AS rank
FROM property WHERE state = 'sold' AND selling_price > 0 GROUP BY property_type_id
