-- Manager deletes of offers; a second delete of the same offer finds it missing.
WITH c AS (SELECT DISTINCT ON (seq) * FROM user_action WHERE action = 'delete_offer' ORDER BY seq),
e AS (SELECT c.*, o.id IS NOT NULL AS present FROM c LEFT JOIN offer o ON o.id = c.offer_id),
w AS (SELECT offer_id, min(seq) AS winner FROM e WHERE role = 'manager' AND present GROUP BY offer_id)
SELECT e.seq, e.offer_id,
       CASE WHEN e.role IS DISTINCT FROM 'manager' THEN 'not_authorized'
            WHEN NOT e.present OR e.seq <> w.winner THEN 'missing_reference' ELSE 'applied' END AS outcome
FROM e LEFT JOIN w ON w.offer_id = e.offer_id
