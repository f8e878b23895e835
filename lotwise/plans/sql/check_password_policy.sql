SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'weak_password' AS rule, 'password' AS column_name FROM user_accounts WHERE password IS NOT NULL AND NOT (length(password) >= 8 AND regexp_matches(password, '[A-Z]') AND regexp_matches(password, '[a-z]') AND regexp_matches(password, '[0-9]') AND regexp_matches(password, '[^A-Za-z0-9]'))
