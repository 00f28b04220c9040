-- Offer count per listing key, ranked largest first, ties by lower key.
SELECT property_id, count(*) AS offer_count,
       row_number() OVER (ORDER BY count(*) DESC, property_id NULLS LAST) AS rank
FROM offer GROUP BY property_id
