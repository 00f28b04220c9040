-- Listings created, sold, canceled and still open at the end of each month, by type.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(least(create_date, write_date))),
                                  date_trunc('month', max(greatest(create_date, write_date))), INTERVAL 1 MONTH)) AS m
    FROM property),
listing AS (
    SELECT property_type_id AS t, date_trunc('month', create_date) AS opened,
           CASE WHEN state IN ('sold', 'canceled') THEN date_trunc('month', write_date) END AS closed, state
    FROM property)
SELECT k.t AS property_type_id, strftime(m, '%Y-%m') AS month,
       count(*) FILTER (WHERE opened = m) AS created,
       count(*) FILTER (WHERE closed = m AND state = 'sold') AS sold,
       count(*) FILTER (WHERE closed = m AND state = 'canceled') AS canceled,
       count(*) FILTER (WHERE opened <= m) - count(*) FILTER (WHERE closed <= m) AS open_at_end
FROM (SELECT DISTINCT t FROM listing) k CROSS JOIN months JOIN listing l ON l.t IS NOT DISTINCT FROM k.t
GROUP BY k.t, m
