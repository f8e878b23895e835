WITH logins AS (
  SELECT request_seq, email, password,
         email IS NULL OR email = '' OR password IS NULL OR password = '' AS missing
  FROM account_requests WHERE kind = 'login'
),
hits AS (
  SELECT l.request_seq, min(u.user_id) AS user_id
  FROM logins l JOIN user_accounts u
    ON lower(strip_accents(u.email)) = lower(strip_accents(l.email)) AND u.password = l.password
  WHERE NOT l.missing
  GROUP BY l.request_seq
)
SELECT l.request_seq,
       CASE WHEN l.missing THEN 'missing_fields' WHEN h.user_id IS NULL THEN 'no_match' ELSE 'matched' END AS status,
       h.user_id, u.first_name || ' ' || u.last_name AS name, u.user_role
FROM logins l
LEFT JOIN hits h ON h.request_seq = l.request_seq
LEFT JOIN user_accounts u ON u.user_id = h.user_id
