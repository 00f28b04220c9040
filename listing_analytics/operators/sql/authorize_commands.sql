-- Each distinct command with whether its role may run its action.
WITH c AS (SELECT DISTINCT seq, action, role FROM user_action)
SELECT seq, action, role, reason IS NULL AS allowed, reason FROM (
  SELECT *, CASE
    WHEN action IS NULL OR action NOT IN ('create_offer', 'update_offer', 'accept_offer', 'refuse_offer',
         'delete_offer', 'sell', 'cancel', 'create_property', 'update_property', 'delete_property') THEN 'invalid_field'
    WHEN role = 'manager' THEN NULL
    WHEN role = 'buyer' AND action IN ('create_offer', 'update_offer') THEN NULL
    ELSE 'not_authorized' END AS reason
  FROM c) x
