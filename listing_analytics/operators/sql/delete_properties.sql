-- Manager deletes of listings with the number of offers each removes.
WITH c AS (SELECT DISTINCT ON (seq) * FROM user_action WHERE action = 'delete_property' ORDER BY seq),
e AS (SELECT c.*, p.id IS NOT NULL AS present FROM c LEFT JOIN property p ON p.id = c.property_id),
w AS (SELECT property_id, min(seq) AS winner FROM e WHERE role = 'manager' AND present GROUP BY property_id),
n AS (SELECT property_id, count(*) AS n FROM offer GROUP BY property_id),
r AS (SELECT e.seq, e.property_id,
             CASE WHEN e.role IS DISTINCT FROM 'manager' THEN 'not_authorized'
                  WHEN NOT e.present OR e.seq <> w.winner THEN 'missing_reference' ELSE 'applied' END AS outcome
      FROM e LEFT JOIN w ON w.property_id = e.property_id)
SELECT r.seq, r.property_id, r.outcome,
       CAST(CASE WHEN r.outcome = 'applied' THEN COALESCE(n.n, 0) ELSE 0 END AS BIGINT) AS offers_deleted
FROM r LEFT JOIN n ON n.property_id = r.property_id
