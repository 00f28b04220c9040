-- The three dearest listings for sale that each refused buyer's highest refused price would buy.
WITH buyers AS (
    SELECT o.partner_id, p.property_type_id, max(o.price) FILTER (WHERE o.status = 'refused') AS budget
    FROM offer o JOIN property p ON p.id = o.property_id
    WHERE p.property_type_id IS NOT NULL
    GROUP BY ALL HAVING budget IS NOT NULL AND count(*) FILTER (WHERE o.status = 'accepted') = 0
), ranked AS (
    SELECT b.*, p.id AS property_id, p.expected_price,
           row_number() OVER (PARTITION BY b.partner_id, b.property_type_id ORDER BY p.expected_price DESC, p.id) AS rank
    FROM buyers b JOIN property p ON p.property_type_id = b.property_type_id AND p.state = 'new' AND p.expected_price > 0
         AND 0.9::DOUBLE * p.expected_price <= b.budget
    WHERE NOT EXISTS (FROM offer o WHERE o.partner_id = b.partner_id AND o.property_id = p.id)
)
SELECT partner_id, property_type_id, rank::INT AS rank, budget, property_id, expected_price FROM ranked WHERE rank <= 3
