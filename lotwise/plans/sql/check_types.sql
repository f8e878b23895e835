SELECT 'zip_codes' AS table_name, CAST(zip_code AS VARCHAR) AS row_key, 'too_long' AS rule, 'zip_code' AS column_name FROM zip_codes WHERE length(zip_code) > 20
UNION
SELECT 'zip_codes' AS table_name, CAST(zip_code AS VARCHAR) AS row_key, 'too_long' AS rule, 'city' AS column_name FROM zip_codes WHERE length(city) > 50
UNION
SELECT 'zip_codes' AS table_name, CAST(zip_code AS VARCHAR) AS row_key, 'too_long' AS rule, 'state' AS column_name FROM zip_codes WHERE length(state) > 50
UNION
SELECT 'addresses' AS table_name, CAST(address_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'street_no' AS column_name FROM addresses WHERE length(street_no) > 20
UNION
SELECT 'addresses' AS table_name, CAST(address_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'street_name' AS column_name FROM addresses WHERE length(street_name) > 100
UNION
SELECT 'addresses' AS table_name, CAST(address_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'apartment_no' AS column_name FROM addresses WHERE length(apartment_no) > 20
UNION
SELECT 'addresses' AS table_name, CAST(address_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'zip_code' AS column_name FROM addresses WHERE length(zip_code) > 20
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'first_name' AS column_name FROM user_accounts WHERE length(first_name) > 50
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'last_name' AS column_name FROM user_accounts WHERE length(last_name) > 50
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'phone' AS column_name FROM user_accounts WHERE length(phone) > 20
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'email' AS column_name FROM user_accounts WHERE length(email) > 100
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'password' AS column_name FROM user_accounts WHERE length(password) > 255
UNION
SELECT 'stores' AS table_name, CAST(store_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'store_name' AS column_name FROM stores WHERE length(store_name) > 100
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'brand' AS column_name FROM vehicles WHERE length(brand) > 50
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'model' AS column_name FROM vehicles WHERE length(model) > 50
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'exterior_color' AS column_name FROM vehicles WHERE length(exterior_color) > 30
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'interior_color' AS column_name FROM vehicles WHERE length(interior_color) > 30
UNION
SELECT 'vehicle_features' AS table_name, CAST(feature_id AS VARCHAR) AS row_key, 'too_long' AS rule, 'feature_name' AS column_name FROM vehicle_features WHERE length(feature_name) > 50
