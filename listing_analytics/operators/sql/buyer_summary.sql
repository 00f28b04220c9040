-- Per buyer: offers, listings bid on, accepted offers, best price and net invoiced.
WITH ids AS (SELECT partner_id FROM offer UNION SELECT partner_id FROM invoice WHERE partner_id IS NOT NULL),
bids AS (SELECT partner_id, count(*) AS offers, count(DISTINCT property_id) AS listings,
                count(*) FILTER (WHERE status = 'accepted') AS accepted, max(price) AS best_price
         FROM offer GROUP BY partner_id),
billed AS (SELECT partner_id, sum(COALESCE(amount_total_signed, amount_total, 0.0)) AS invoiced
           FROM invoice WHERE state = 'posted' AND move_type IN ('out_invoice', 'out_refund') GROUP BY partner_id)
SELECT ids.partner_id, b.name AS partner_name, COALESCE(bids.offers, 0) AS offers,
       COALESCE(bids.listings, 0) AS listings, COALESCE(bids.accepted, 0) AS accepted, bids.best_price,
       COALESCE(billed.invoiced, 0.0) AS invoiced
FROM ids LEFT JOIN bids USING (partner_id) LEFT JOIN billed USING (partner_id)
LEFT JOIN partner b ON b.id = ids.partner_id
