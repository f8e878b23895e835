SELECT 'addresses' AS table_name, CAST(c.address_id AS VARCHAR) AS row_key, 'orphan' AS rule, 'zip_code' AS column_name FROM addresses c WHERE c.zip_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zip_codes p WHERE lower(strip_accents(p.zip_code)) = lower(strip_accents(c.zip_code)))
UNION
SELECT 'user_accounts' AS table_name, CAST(c.user_id AS VARCHAR) AS row_key, 'orphan' AS rule, 'address_id' AS column_name FROM user_accounts c WHERE c.address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM addresses p WHERE p.address_id = c.address_id)
UNION
SELECT 'user_accounts' AS table_name, CAST(c.user_id AS VARCHAR) AS row_key, 'orphan' AS rule, 'store_id' AS column_name FROM user_accounts c WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = c.store_id)
UNION
SELECT 'stores' AS table_name, CAST(c.store_id AS VARCHAR) AS row_key, 'orphan' AS rule, 'address_id' AS column_name FROM stores c WHERE c.address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM addresses p WHERE p.address_id = c.address_id)
UNION
SELECT 'stores' AS table_name, CAST(c.store_id AS VARCHAR) AS row_key, 'orphan' AS rule, 'manager_id' AS column_name FROM stores c WHERE c.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_accounts p WHERE p.user_id = c.manager_id)
UNION
SELECT 'vehicles' AS table_name, CAST(c.vehicle_id AS VARCHAR) AS row_key, 'orphan' AS rule, 'store_id' AS column_name FROM vehicles c WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = c.store_id)
UNION
SELECT 'vehicle_feature_map' AS table_name, CAST(c.feature_id AS VARCHAR) || ':' || CAST(c.vehicle_id AS VARCHAR) AS row_key, 'orphan' AS rule, 'feature_id' AS column_name FROM vehicle_feature_map c WHERE c.feature_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicle_features p WHERE p.feature_id = c.feature_id)
UNION
SELECT 'vehicle_feature_map' AS table_name, CAST(c.feature_id AS VARCHAR) || ':' || CAST(c.vehicle_id AS VARCHAR) AS row_key, 'orphan' AS rule, 'vehicle_id' AS column_name FROM vehicle_feature_map c WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION
SELECT 'purchases' AS table_name, CAST(c.trans_id AS VARCHAR) AS row_key, 'orphan' AS rule, 'buyer_id' AS column_name FROM purchases c WHERE c.buyer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_accounts p WHERE p.user_id = c.buyer_id)
UNION
SELECT 'purchases' AS table_name, CAST(c.trans_id AS VARCHAR) AS row_key, 'orphan' AS rule, 'vehicle_id' AS column_name FROM purchases c WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
