-- The five headline figures as of 2026-06-20 12:00 UTC.
SELECT count(*) AS total_properties,
       count(*) FILTER (WHERE state = 'new') AS for_sale,
       count(*) FILTER (WHERE state = 'sold' AND write_date >= TIMESTAMP '2026-06-01') AS sold_this_month,
       CAST(COALESCE(round(avg(selling_price) FILTER (WHERE state = 'sold' AND selling_price > 0)), 0) AS BIGINT)
         AS avg_selling_price_all,
       CAST(COALESCE(round(avg(selling_price) FILTER (WHERE state = 'sold' AND selling_price > 0
                                                      AND write_date >= TIMESTAMP '2026-06-01')), 0) AS BIGINT)
         AS avg_selling_price_month
FROM property
