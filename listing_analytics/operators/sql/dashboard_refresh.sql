-- Every dashboard figure with its display string (integer, '.' between groups of three digits).
WITH k AS (SELECT count(*) AS total_properties,
       count(*) FILTER (WHERE state = 'new') AS for_sale,
       count(*) FILTER (WHERE state = 'sold' AND write_date >= TIMESTAMP '2026-06-01') AS sold_this_month,
       CAST(COALESCE(round(avg(selling_price) FILTER (WHERE state = 'sold' AND selling_price > 0)), 0) AS BIGINT)
         AS avg_selling_price_all,
       CAST(COALESCE(round(avg(selling_price) FILTER (WHERE state = 'sold' AND selling_price > 0
                                                      AND write_date >= TIMESTAMP '2026-06-01')), 0) AS BIGINT)
         AS avg_selling_price_month
FROM property),
r AS (
WITH spine AS (SELECT strftime(DATE '2026-06-01' - INTERVAL (11 - i) MONTH, '%Y-%m') AS month FROM range(12) r(i)), inv AS (
  SELECT strftime(COALESCE(invoice_date, date), '%Y-%m') AS month,
         COALESCE(amount_total_signed, amount_total, 0.0) AS amount
  FROM invoice i
  WHERE i.state = 'posted' AND i.move_type IN ('out_invoice', 'out_refund')
    AND EXISTS (SELECT 1 FROM property p WHERE p.state = 'sold' AND p.invoice_id = i.id)
), lst AS (
  SELECT strftime(COALESCE(write_date, create_date), '%Y-%m') AS month, selling_price AS amount
  FROM property WHERE state = 'sold' AND selling_price > 0
),
a AS (SELECT s.month, COALESCE(sum(inv.amount), 0.0) AS revenue FROM spine s LEFT JOIN inv ON inv.month = s.month
      GROUP BY s.month),
b AS (SELECT s.month, COALESCE(sum(lst.amount), 0.0) AS revenue FROM spine s LEFT JOIN lst ON lst.month = s.month
      GROUP BY s.month),
flag AS (SELECT bool_or(revenue <> 0) AS use_invoice FROM a)
SELECT a.month, CASE WHEN flag.use_invoice THEN a.revenue ELSE b.revenue END AS revenue,
       CASE WHEN flag.use_invoice THEN 'invoice' ELSE 'listing' END AS source
FROM a JOIN b ON a.month = b.month, flag
),
o AS (
WITH labelled AS (
  SELECT CASE WHEN t.name IS NULL OR t.name = '' THEN 'Unknown' ELSE t.name END AS label
  FROM offer o LEFT JOIN property p ON p.id = o.property_id LEFT JOIN property_type t ON t.id = p.property_type_id
)
SELECT label, count(*) AS offer_count,
       row_number() OVER (ORDER BY count(*) DESC, encode(label)) AS rank
FROM labelled GROUP BY label
),
figures AS (
  SELECT 'kpi' AS section, 'total_properties' AS label, CAST(total_properties AS DOUBLE) AS value FROM k
  UNION ALL SELECT 'kpi', 'for_sale', CAST(for_sale AS DOUBLE) FROM k
  UNION ALL SELECT 'kpi', 'sold_this_month', CAST(sold_this_month AS DOUBLE) FROM k
  UNION ALL SELECT 'kpi', 'avg_selling_price_all', CAST(avg_selling_price_all AS DOUBLE) FROM k
  UNION ALL SELECT 'kpi', 'avg_selling_price_month', CAST(avg_selling_price_month AS DOUBLE) FROM k
  UNION ALL SELECT 'revenue', month, revenue FROM r
  UNION ALL SELECT 'offers_by_type', label, CAST(offer_count AS DOUBLE) FROM o
)
SELECT section, label, value, replace(format('{:,}', CAST(round(value) AS BIGINT)), ',', '.') AS formatted
FROM figures
