-- Count and rounded (half up) mean selling price of priced sales.
SELECT count(*) AS listings, CAST(COALESCE(round(avg(selling_price)), 0) AS BIGINT) AS avg_selling_price
FROM property WHERE state = 'sold' AND selling_price > 0
