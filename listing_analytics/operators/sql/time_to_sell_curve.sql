-- Share of each type's listings still unsold at every age, in days, at which one sold.
WITH watched AS (
    SELECT property_type_id, state = 'sold' AS sale, create_date,
           CASE WHEN state IN ('sold', 'canceled') THEN write_date ELSE TIMESTAMP '2026-07-01' END AS until
    FROM property
), ages AS (
    SELECT property_type_id, (epoch_us(until) - epoch_us(create_date)) // 86400000000 AS days, count(*) AS n,
           count(*) FILTER (WHERE sale) AS sold
    FROM watched WHERE until >= create_date GROUP BY ALL
), risks AS (
    SELECT *, sum(n) OVER (PARTITION BY property_type_id ORDER BY days DESC) AS at_risk FROM ages
)
SELECT property_type_id, days, at_risk::BIGINT AS at_risk, sold,
       product(1 - sold / at_risk) OVER (PARTITION BY property_type_id ORDER BY days) AS unsold_share
FROM risks WHERE sold > 0
