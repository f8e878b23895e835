SELECT s.store_id, s.manager_id, u.store_id AS manager_store_id,
       CASE WHEN u.user_id IS NULL THEN 'manager_missing' WHEN u.store_id IS NULL THEN 'store_unset'
            ELSE 'store_differs' END AS problem
FROM stores s LEFT JOIN user_accounts u ON u.user_id = s.manager_id
WHERE u.user_id IS NULL OR u.store_id IS NULL OR u.store_id <> s.store_id
