-- Each type with the ids of its listings, highest id first.
SELECT t.id, t.name,
       COALESCE((SELECT list(p.id ORDER BY p.id DESC) FROM property p WHERE p.property_type_id = t.id),
                []::BIGINT[]) AS property_ids
FROM property_type t
