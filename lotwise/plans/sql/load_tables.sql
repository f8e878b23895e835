SELECT 'zip_codes' AS table_name, count(*) AS row_count FROM zip_codes
UNION ALL SELECT 'addresses', count(*) FROM addresses
UNION ALL SELECT 'user_accounts', count(*) FROM user_accounts
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'vehicle_features', count(*) FROM vehicle_features
UNION ALL SELECT 'vehicle_feature_map', count(*) FROM vehicle_feature_map
UNION ALL SELECT 'purchases', count(*) FROM purchases
