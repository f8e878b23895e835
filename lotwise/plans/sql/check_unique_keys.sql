SELECT 'zip_codes' AS table_name, CAST(zip_code AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'zip_code' AS column_name FROM zip_codes WHERE zip_code IS NOT NULL AND (lower(strip_accents(zip_code))) IN (SELECT lower(strip_accents(zip_code)) FROM zip_codes WHERE zip_code IS NOT NULL GROUP BY lower(strip_accents(zip_code)) HAVING count(*) > 1)
UNION
SELECT 'addresses' AS table_name, CAST(address_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'address_id' AS column_name FROM addresses WHERE address_id IS NOT NULL AND (address_id) IN (SELECT address_id FROM addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1)
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'user_id' AS column_name FROM user_accounts WHERE user_id IS NOT NULL AND (user_id) IN (SELECT user_id FROM user_accounts WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'email' AS column_name FROM user_accounts WHERE email IS NOT NULL AND (lower(strip_accents(email))) IN (SELECT lower(strip_accents(email)) FROM user_accounts WHERE email IS NOT NULL GROUP BY lower(strip_accents(email)) HAVING count(*) > 1)
UNION
SELECT 'stores' AS table_name, CAST(store_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'store_id' AS column_name FROM stores WHERE store_id IS NOT NULL AND (store_id) IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1)
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'vehicle_id' AS column_name FROM vehicles WHERE vehicle_id IS NOT NULL AND (vehicle_id) IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1)
UNION
SELECT 'vehicle_features' AS table_name, CAST(feature_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'feature_id' AS column_name FROM vehicle_features WHERE feature_id IS NOT NULL AND (feature_id) IN (SELECT feature_id FROM vehicle_features WHERE feature_id IS NOT NULL GROUP BY feature_id HAVING count(*) > 1)
UNION
SELECT 'vehicle_features' AS table_name, CAST(feature_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'feature_name' AS column_name FROM vehicle_features WHERE feature_name IS NOT NULL AND (lower(strip_accents(feature_name))) IN (SELECT lower(strip_accents(feature_name)) FROM vehicle_features WHERE feature_name IS NOT NULL GROUP BY lower(strip_accents(feature_name)) HAVING count(*) > 1)
UNION
SELECT 'vehicle_feature_map' AS table_name, CAST(feature_id AS VARCHAR) || ':' || CAST(vehicle_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'feature_id,vehicle_id' AS column_name FROM vehicle_feature_map WHERE feature_id IS NOT NULL AND vehicle_id IS NOT NULL AND (feature_id, vehicle_id) IN (SELECT feature_id, vehicle_id FROM vehicle_feature_map WHERE feature_id IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY feature_id, vehicle_id HAVING count(*) > 1)
UNION
SELECT 'purchases' AS table_name, CAST(trans_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'trans_id' AS column_name FROM purchases WHERE trans_id IS NOT NULL AND (trans_id) IN (SELECT trans_id FROM purchases WHERE trans_id IS NOT NULL GROUP BY trans_id HAVING count(*) > 1)
UNION
SELECT 'purchases' AS table_name, CAST(trans_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, 'vehicle_id' AS column_name FROM purchases WHERE vehicle_id IS NOT NULL AND (vehicle_id) IN (SELECT vehicle_id FROM purchases WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1)
