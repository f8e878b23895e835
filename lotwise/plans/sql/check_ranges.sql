SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'range' AS rule, 'year' AS column_name FROM vehicles WHERE year IS NOT NULL AND NOT (year >= 1900 AND year <= 2100)
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'range' AS rule, 'mileage' AS column_name FROM vehicles WHERE mileage IS NOT NULL AND NOT (mileage >= 0)
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'range' AS rule, 'price' AS column_name FROM vehicles WHERE price IS NOT NULL AND NOT (price > 0)
UNION
SELECT 'vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'range' AS rule, 'seating_capacity' AS column_name FROM vehicles WHERE seating_capacity IS NOT NULL AND NOT (seating_capacity >= 1 AND seating_capacity <= 15)
UNION
SELECT 'purchases' AS table_name, CAST(trans_id AS VARCHAR) AS row_key, 'range' AS rule, 'sale_price' AS column_name FROM purchases WHERE sale_price IS NOT NULL AND NOT (sale_price > 0)
