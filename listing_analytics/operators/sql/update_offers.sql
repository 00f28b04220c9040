-- Offer patches: outcome and the offer's values after each command.
WITH c AS (SELECT DISTINCT ON (seq) * FROM user_action WHERE action = 'update_offer' ORDER BY seq),
e AS (
  SELECT c.*, o.id IS NOT NULL AS present, o.status AS status0, o.price AS price0, o.partner_id AS partner0,
         o.validity AS validity0, o.deadline AS deadline0, list_distinct(COALESCE(c.set_fields, [])) AS f,
         b.id IS NOT NULL AS partner_ok
  FROM c LEFT JOIN offer o ON o.id = c.offer_id LEFT JOIN partner b ON b.id = c.partner_id),
r AS (
  SELECT e.*, CASE
    WHEN role IS NULL OR role NOT IN ('manager', 'buyer') THEN 'not_authorized'
    WHEN NOT present THEN 'missing_reference'
    WHEN role = 'buyer' AND status0 IS NOT NULL THEN 'offer_decided'
    WHEN len(f) = 0 OR len(list_filter(f, lambda x: x NOT IN ('price', 'validity', 'deadline', 'partner_id'))) > 0
         OR (list_contains(f, 'price') AND price IS NULL)
         OR (list_contains(f, 'partner_id') AND partner_id IS NULL) THEN 'invalid_field'
    WHEN list_contains(f, 'partner_id') AND NOT partner_ok THEN 'missing_reference'
    ELSE 'applied' END AS outcome
  FROM e),
w AS (
  SELECT r.*,
    CASE WHEN outcome = 'applied' AND list_contains(f, 'price') THEN struct_pack(v := price) END AS w_price,
    CASE WHEN outcome = 'applied' AND list_contains(f, 'partner_id') THEN struct_pack(v := partner_id) END AS w_partner,
    CASE WHEN outcome = 'applied' AND (list_contains(f, 'validity') OR (list_contains(f, 'deadline') AND deadline IS NOT NULL))
         THEN struct_pack(v := CAST(CASE WHEN list_contains(f, 'deadline') AND deadline IS NOT NULL
                                         THEN date_diff('day', CAST(ts AS DATE), deadline) ELSE validity END AS INTEGER)) END
      AS w_validity,
    CASE WHEN outcome = 'applied' AND (list_contains(f, 'validity') OR list_contains(f, 'deadline'))
         THEN struct_pack(v := CASE WHEN list_contains(f, 'deadline') THEN deadline
                                    ELSE CAST(CAST(ts AS DATE) + CAST(COALESCE(validity, 0) AS INTEGER) AS DATE) END) END
      AS w_deadline
  FROM r),
s AS (
  SELECT w.*,
    last_value(w_price IGNORE NULLS) OVER win AS l_price, last_value(w_partner IGNORE NULLS) OVER win AS l_partner,
    last_value(w_validity IGNORE NULLS) OVER win AS l_validity, last_value(w_deadline IGNORE NULLS) OVER win AS l_deadline
  FROM w WINDOW win AS (PARTITION BY offer_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, offer_id, outcome,
       CASE WHEN present THEN CASE WHEN l_price IS NULL THEN price0 ELSE l_price.v END END AS price,
       CASE WHEN present THEN CASE WHEN l_partner IS NULL THEN partner0 ELSE l_partner.v END END AS partner_id,
       CASE WHEN present THEN CASE WHEN l_validity IS NULL THEN validity0 ELSE l_validity.v END END AS validity,
       CASE WHEN present THEN CASE WHEN l_deadline IS NULL THEN deadline0 ELSE l_deadline.v END END AS deadline,
       status0 AS status
FROM s
