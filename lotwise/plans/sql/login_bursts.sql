WITH failed AS (
  SELECT r.request_seq, r.email, r.requested_at, lower(strip_accents(r.email)) AS k
  FROM account_requests r
  WHERE r.kind = 'login' AND r.email <> '' AND r.password <> ''
    AND NOT EXISTS (
      SELECT 1 FROM user_accounts u
      WHERE lower(strip_accents(u.email)) = lower(strip_accents(r.email)) AND u.password = r.password)
),
marked AS (
  SELECT *, coalesce(requested_at - lag(requested_at) OVER w > INTERVAL 10 MINUTE, false) AS starts
  FROM failed WINDOW w AS (PARTITION BY k ORDER BY requested_at, request_seq)
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY k ORDER BY requested_at, request_seq) AS burst FROM marked
)
SELECT first(request_seq ORDER BY requested_at, request_seq) AS first_request_seq,
       first(email ORDER BY requested_at, request_seq) AS email,
       count(*) AS failed_logins, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM numbered
GROUP BY k, burst
