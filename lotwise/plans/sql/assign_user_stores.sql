WITH users AS (SELECT user_id, min(store_id) AS store_id FROM user_accounts GROUP BY user_id),
winners AS (
  SELECT s.manager_id AS user_id, max(s.store_id) AS new_store_id
  FROM stores s WHERE s.manager_id IN (SELECT user_id FROM users)
  GROUP BY s.manager_id
)
SELECT s.store_id, s.manager_id AS user_id,
       CASE WHEN u.user_id IS NULL THEN 'not_found' ELSE 'updated' END AS status,
       u.store_id AS previous_store_id, w.new_store_id
FROM stores s
LEFT JOIN users u ON u.user_id = s.manager_id
LEFT JOIN winners w ON w.user_id = s.manager_id
