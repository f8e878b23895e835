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
UNION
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
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'enum' AS rule, 'user_role' AS column_name FROM user_accounts WHERE user_role IS NOT NULL AND lower(strip_accents(user_role)) NOT IN ('buyer', 'seller', 'manager', 'admin')
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'enum' AS rule, 'vehicle_condition' AS column_name FROM vehicles WHERE vehicle_condition IS NOT NULL AND lower(strip_accents(vehicle_condition)) NOT IN ('certified pre-owned', 'no accidents', 'clean title', 'one owner')
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'enum' AS rule, 'body_style' AS column_name FROM vehicles WHERE body_style IS NOT NULL AND lower(strip_accents(body_style)) NOT IN ('sedan', 'suv', 'truck', 'van', 'coupe', 'hatchback')
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'enum' AS rule, 'fuel_type' AS column_name FROM vehicles WHERE fuel_type IS NOT NULL AND lower(strip_accents(fuel_type)) NOT IN ('ev', 'phev', 'hybrid', 'gas', 'diesel', 'hydrogen')
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'enum' AS rule, 'drivetrain' AS column_name FROM vehicles WHERE drivetrain IS NOT NULL AND lower(strip_accents(drivetrain)) NOT IN ('4wd', 'awd', 'fwd', 'rwd')
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'enum' AS rule, 'transmission' AS column_name FROM vehicles WHERE transmission IS NOT NULL AND lower(strip_accents(transmission)) NOT IN ('automatic', 'cvt', 'manual')
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'range' AS rule, 'year' AS column_name FROM vehicles WHERE year IS NOT NULL AND NOT (year >= 1900 AND year <= 2100)
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'range' AS rule, 'mileage' AS column_name FROM vehicles WHERE mileage IS NOT NULL AND NOT (mileage >= 0)
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'range' AS rule, 'price' AS column_name FROM vehicles WHERE price IS NOT NULL AND NOT (price > 0)
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'range' AS rule, 'seating_capacity' AS column_name FROM vehicles WHERE seating_capacity IS NOT NULL AND NOT (seating_capacity >= 1 AND seating_capacity <= 15)
UNION
SELECT 'purchases' AS table_name, CAST(trans_id AS VARCHAR) AS row_key, 'range' AS rule, 'sale_price' AS column_name FROM purchases WHERE sale_price IS NOT NULL AND NOT (sale_price > 0)
UNION
SELECT 'user_accounts' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'weak_password' AS rule, 'password' AS column_name FROM user_accounts WHERE password IS NOT NULL AND NOT (length(password) >= 8 AND regexp_matches(password, '[A-Z]') AND regexp_matches(password, '[a-z]') AND regexp_matches(password, '[0-9]') AND regexp_matches(password, '[^A-Za-z0-9]'))
UNION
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
UNION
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
