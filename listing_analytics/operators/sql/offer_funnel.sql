-- Offers created per month by current status.
SELECT strftime(create_date, '%Y-%m') AS month, count(*) AS offers,
       count(*) FILTER (WHERE status IS NULL) AS pending,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'refused') AS refused,
       count(*) FILTER (WHERE status = 'expired') AS expired,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('accepted', 'refused', 'expired')) AS other
FROM offer GROUP BY 1
