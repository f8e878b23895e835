WITH reg AS (
  SELECT request_seq, lower(strip_accents(email)) AS k,
         (first_name IS NULL OR first_name = '' OR last_name IS NULL OR last_name = ''
          OR email IS NULL OR email = '' OR password IS NULL OR password = '') AS missing,
         coalesce(length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100
                  OR length(password) > 255, false) AS too_long,
         NOT coalesce(length(password) >= 8 AND regexp_matches(password, '[A-Z]')
                      AND regexp_matches(password, '[a-z]') AND regexp_matches(password, '[0-9]')
                      AND regexp_matches(password, '[^A-Za-z0-9]'), false) AS weak
  FROM account_requests WHERE kind = 'register'
),
existing AS (SELECT DISTINCT lower(strip_accents(email)) AS k FROM user_accounts WHERE email IS NOT NULL),
first_ok AS (SELECT k, min(request_seq) AS first_seq FROM reg WHERE NOT missing AND NOT too_long AND NOT weak GROUP BY k),
outcome AS (
  SELECT r.request_seq,
         CASE WHEN r.missing THEN 'missing_fields'
              WHEN e.k IS NOT NULL THEN 'duplicate_email'
              WHEN f.first_seq < r.request_seq THEN 'duplicate_email'
              WHEN r.too_long THEN 'invalid'
              WHEN r.weak THEN 'weak_password'
              ELSE 'inserted' END AS status
  FROM reg r LEFT JOIN existing e ON e.k = r.k LEFT JOIN first_ok f ON f.k = r.k
)
SELECT request_seq, status,
       CASE WHEN status = 'inserted'
            THEN (SELECT max(user_id) FROM user_accounts)
                 + row_number() OVER (PARTITION BY status = 'inserted' ORDER BY request_seq) END AS user_id
FROM outcome
