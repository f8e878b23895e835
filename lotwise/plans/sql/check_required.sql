SELECT 'zip_codes' AS table_name, CAST(zip_code AS VARCHAR) AS row_key, 'required' AS rule, 'zip_code' AS column_name FROM zip_codes WHERE zip_code IS NULL
UNION
SELECT 'zip_codes' AS table_name, CAST(zip_code AS VARCHAR) AS row_key, 'required' AS rule, 'city' AS column_name FROM zip_codes WHERE city IS NULL
UNION
SELECT 'zip_codes' AS table_name, CAST(zip_code AS VARCHAR) AS row_key, 'required' AS rule, 'state' AS column_name FROM zip_codes WHERE state IS NULL
UNION
SELECT 'addresses' AS table_name, CAST(address_id AS VARCHAR) AS row_key, 'required' AS rule, 'address_id' AS column_name FROM addresses WHERE address_id IS NULL
UNION
SELECT 'addresses' AS table_name, CAST(address_id AS VARCHAR) AS row_key, 'required' AS rule, 'street_no' AS column_name FROM addresses WHERE street_no IS NULL
UNION
SELECT 'addresses' AS table_name, CAST(address_id AS VARCHAR) AS row_key, 'required' AS rule, 'street_name' AS column_name FROM addresses WHERE street_name IS NULL
UNION
SELECT 'addresses' AS table_name, CAST(address_id AS VARCHAR) AS row_key, 'required' AS rule, 'zip_code' AS column_name FROM addresses WHERE zip_code IS NULL
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'required' AS rule, 'user_id' AS column_name FROM user_accounts WHERE user_id IS NULL
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'required' AS rule, 'first_name' AS column_name FROM user_accounts WHERE first_name IS NULL
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'required' AS rule, 'last_name' AS column_name FROM user_accounts WHERE last_name IS NULL
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'required' AS rule, 'email' AS column_name FROM user_accounts WHERE email IS NULL
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'required' AS rule, 'password' AS column_name FROM user_accounts WHERE password IS NULL
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'required' AS rule, 'user_role' AS column_name FROM user_accounts WHERE user_role IS NULL
UNION
SELECT 'stores' AS table_name, CAST(store_id AS VARCHAR) AS row_key, 'required' AS rule, 'store_id' AS column_name FROM stores WHERE store_id IS NULL
UNION
SELECT 'stores' AS table_name, CAST(store_id AS VARCHAR) AS row_key, 'required' AS rule, 'store_name' AS column_name FROM stores WHERE store_name IS NULL
UNION
SELECT 'stores' AS table_name, CAST(store_id AS VARCHAR) AS row_key, 'required' AS rule, 'address_id' AS column_name FROM stores WHERE address_id IS NULL
UNION
SELECT 'stores' AS table_name, CAST(store_id AS VARCHAR) AS row_key, 'required' AS rule, 'manager_id' AS column_name FROM stores WHERE manager_id IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'vehicle_id' AS column_name FROM vehicles WHERE vehicle_id IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'brand' AS column_name FROM vehicles WHERE brand IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'model' AS column_name FROM vehicles WHERE model IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'year' AS column_name FROM vehicles WHERE year IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'mileage' AS column_name FROM vehicles WHERE mileage IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'price' AS column_name FROM vehicles WHERE price IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'vehicle_condition' AS column_name FROM vehicles WHERE vehicle_condition IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'body_style' AS column_name FROM vehicles WHERE body_style IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'fuel_type' AS column_name FROM vehicles WHERE fuel_type IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'drivetrain' AS column_name FROM vehicles WHERE drivetrain IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'transmission' AS column_name FROM vehicles WHERE transmission IS NULL
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'store_id' AS column_name FROM vehicles WHERE store_id IS NULL
UNION
SELECT 'vehicle_features' AS table_name, CAST(feature_id AS VARCHAR) AS row_key, 'required' AS rule, 'feature_id' AS column_name FROM vehicle_features WHERE feature_id IS NULL
UNION
SELECT 'vehicle_features' AS table_name, CAST(feature_id AS VARCHAR) AS row_key, 'required' AS rule, 'feature_name' AS column_name FROM vehicle_features WHERE feature_name IS NULL
UNION
SELECT 'vehicle_feature_map' AS table_name, CAST(feature_id AS VARCHAR) || ':' || CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'feature_id' AS column_name FROM vehicle_feature_map WHERE feature_id IS NULL
UNION
SELECT 'vehicle_feature_map' AS table_name, CAST(feature_id AS VARCHAR) || ':' || CAST(vehicle_id AS VARCHAR) AS row_key, 'required' AS rule, 'vehicle_id' AS column_name FROM vehicle_feature_map WHERE vehicle_id IS NULL
UNION
SELECT 'purchases' AS table_name, CAST(trans_id AS VARCHAR) AS row_key, 'required' AS rule, 'trans_id' AS column_name FROM purchases WHERE trans_id IS NULL
UNION
SELECT 'purchases' AS table_name, CAST(trans_id AS VARCHAR) AS row_key, 'required' AS rule, 'buyer_id' AS column_name FROM purchases WHERE buyer_id IS NULL
UNION
SELECT 'purchases' AS table_name, CAST(trans_id AS VARCHAR) AS row_key, 'required' AS rule, 'vehicle_id' AS column_name FROM purchases WHERE vehicle_id IS NULL
UNION
SELECT 'purchases' AS table_name, CAST(trans_id AS VARCHAR) AS row_key, 'required' AS rule, 'sale_price' AS column_name FROM purchases WHERE sale_price IS NULL
UNION
SELECT 'purchases' AS table_name, CAST(trans_id AS VARCHAR) AS row_key, 'required' AS rule, 'purchase_date' AS column_name FROM purchases WHERE purchase_date IS NULL
