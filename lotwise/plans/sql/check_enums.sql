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
