-- Accept commands: per listing the first eligible acceptance sells it.
WITH c AS (SELECT DISTINCT ON (seq) * FROM user_action WHERE action = 'accept_offer' ORDER BY seq),
e AS (SELECT c.seq, c.offer_id, c.role, o.property_id AS listing, o.id IS NOT NULL AND p.id IS NOT NULL AS present,
             p.state = 'sold' AS sold0,
             o.price IS NOT NULL AND o.price <> 0 AND o.price < 0.9::DOUBLE * COALESCE(p.expected_price, 0.0) AS floor_fail
      FROM c LEFT JOIN offer o ON o.id = c.offer_id LEFT JOIN property p ON p.id = o.property_id),
w AS (SELECT listing, min(seq) AS winner FROM e
      WHERE role = 'manager' AND present AND NOT COALESCE(sold0, false) AND NOT COALESCE(floor_fail, false)
      GROUP BY listing)
SELECT e.seq, e.offer_id, e.listing AS property_id,
       CASE WHEN e.role IS DISTINCT FROM 'manager' THEN 'not_authorized'
            WHEN NOT e.present THEN 'missing_reference'
            WHEN COALESCE(e.sold0, false) OR e.seq > w.winner THEN 'already_sold'
            WHEN COALESCE(e.floor_fail, false) THEN 'price_below_floor' ELSE 'applied' END AS outcome
FROM e LEFT JOIN w ON w.listing = e.listing
