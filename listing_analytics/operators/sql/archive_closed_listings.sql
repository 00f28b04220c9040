-- Listings closed before the cutoff, the year they closed in, and how many offers they take along.
SELECT p.id, year(p.write_date)::INT AS archive_year, (SELECT count(*) FROM offer o WHERE o.property_id = p.id) AS offers
FROM property p WHERE p.state IN ('sold', 'canceled') AND p.write_date < TIMESTAMP '2025-07-01'
