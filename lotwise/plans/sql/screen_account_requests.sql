WITH reg AS (SELECT * FROM account_requests WHERE kind = 'register')
SELECT request_seq, 'required' AS rule, 'first_name' AS column_name FROM reg WHERE first_name IS NULL OR first_name = ''
UNION SELECT request_seq, 'required', 'last_name' FROM reg WHERE last_name IS NULL OR last_name = ''
UNION SELECT request_seq, 'required', 'email' FROM reg WHERE email IS NULL OR email = ''
UNION SELECT request_seq, 'required', 'password' FROM reg WHERE password IS NULL OR password = ''
UNION SELECT request_seq, 'too_long', 'first_name' FROM reg WHERE length(first_name) > 50
UNION SELECT request_seq, 'too_long', 'last_name' FROM reg WHERE length(last_name) > 50
UNION SELECT request_seq, 'too_long', 'email' FROM reg WHERE length(email) > 100
UNION SELECT request_seq, 'too_long', 'password' FROM reg WHERE length(password) > 255
UNION SELECT request_seq, 'weak_password', 'password' FROM reg
  WHERE password <> '' AND NOT (length(password) >= 8 AND regexp_matches(password, '[A-Z]')
        AND regexp_matches(password, '[a-z]') AND regexp_matches(password, '[0-9]')
        AND regexp_matches(password, '[^A-Za-z0-9]'))
