-- Listings with a set, non-zero selling price below 90% of the asking price.
SELECT id, selling_price, expected_price FROM property
WHERE selling_price IS NOT NULL AND selling_price <> 0
  AND selling_price < 0.9::DOUBLE * COALESCE(expected_price, 0.0)
