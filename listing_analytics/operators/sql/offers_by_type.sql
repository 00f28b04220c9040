-- Offers per listing-type name; untyped or unknown listings count as Unknown.
WITH labelled AS (
  SELECT CASE WHEN t.name IS NULL OR t.name = '' THEN 'Unknown' ELSE t.name END AS label
  FROM offer o LEFT JOIN property p ON p.id = o.property_id LEFT JOIN property_type t ON t.id = p.property_type_id
)
SELECT label, count(*) AS offer_count,
       row_number() OVER (ORDER BY count(*) DESC, encode(label)) AS rank
FROM labelled GROUP BY label
