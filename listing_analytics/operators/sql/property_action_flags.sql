-- Whether sell and cancel are offered for each listing.
SELECT id, state, state IS DISTINCT FROM 'sold' AS show_sell,
       state IS DISTINCT FROM 'sold' AND state IS DISTINCT FROM 'canceled' AS show_cancel
FROM property
