SELECT 'available_inventory_by_body_type' AS report_name, count(*) AS rows_written FROM (
WITH profile AS (
  SELECT s.store_id, s.store_name,
         concat_ws(' ', a.street_no, a.street_name,
                   CASE WHEN a.apartment_no IS NULL THEN '' ELSE '#' || a.apartment_no END,
                   z.city, z.state, a.zip_code) AS store_address,
         u.first_name || ' ' || u.last_name AS manager_name
  FROM stores s
  JOIN addresses a ON a.address_id = s.address_id
  JOIN zip_codes z ON z.zip_code = a.zip_code
  JOIN user_accounts u ON u.user_id = s.manager_id
),
avail AS (
  SELECT store_id, CASE lower(strip_accents(body_style))
      WHEN 'sedan' THEN 'sedan' WHEN 'suv' THEN 'SUV' WHEN 'truck' THEN 'truck'
      WHEN 'van' THEN 'van' WHEN 'coupe' THEN 'coupe' WHEN 'hatchback' THEN 'hatchback'
      ELSE body_style END AS body_style
  FROM vehicles v
  WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.vehicle_id = v.vehicle_id)
)
SELECT p.store_id, p.store_name, p.store_address, p.manager_name, a.body_style,
       count(*) AS available_vehicles
FROM avail a JOIN profile p ON p.store_id = a.store_id
GROUP BY p.store_id, p.store_name, p.store_address, p.manager_name, a.body_style
)
UNION ALL
SELECT 'monthly_sales_by_body_type', count(*) FROM (
WITH profile AS (
  SELECT s.store_id, s.store_name,
         concat_ws(' ', a.street_no, a.street_name,
                   CASE WHEN a.apartment_no IS NULL THEN '' ELSE '#' || a.apartment_no END,
                   z.city, z.state, a.zip_code) AS store_address,
         u.first_name || ' ' || u.last_name AS manager_name
  FROM stores s
  JOIN addresses a ON a.address_id = s.address_id
  JOIN zip_codes z ON z.zip_code = a.zip_code
  JOIN user_accounts u ON u.user_id = s.manager_id
),
sales AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases),
month_sales AS (
  SELECT v.store_id, CASE lower(strip_accents(body_style))
      WHEN 'sedan' THEN 'sedan' WHEN 'suv' THEN 'SUV' WHEN 'truck' THEN 'truck'
      WHEN 'van' THEN 'van' WHEN 'coupe' THEN 'coupe' WHEN 'hatchback' THEN 'hatchback'
      ELSE body_style END AS body_style
  FROM sales s JOIN vehicles v ON v.vehicle_id = s.vehicle_id
  WHERE s.purchase_date >= DATE '2026-06-01' AND s.purchase_date <= DATE '2026-06-30'
)
SELECT p.store_id, p.store_name, p.store_address, p.manager_name, m.body_style,
       count(*) AS cars_sold_this_month
FROM month_sales m JOIN profile p ON p.store_id = m.store_id
GROUP BY p.store_id, p.store_name, p.store_address, p.manager_name, m.body_style
)
UNION ALL
SELECT 'high_performing_stores', count(*) FROM (
WITH profile AS (
  SELECT s.store_id, s.store_name,
         concat_ws(' ', a.street_no, a.street_name,
                   CASE WHEN a.apartment_no IS NULL THEN '' ELSE '#' || a.apartment_no END,
                   z.city, z.state, a.zip_code) AS store_address,
         u.first_name || ' ' || u.last_name AS manager_name
  FROM stores s
  JOIN addresses a ON a.address_id = s.address_id
  JOIN zip_codes z ON z.zip_code = a.zip_code
  JOIN user_accounts u ON u.user_id = s.manager_id
),
sales AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases),
months AS (
  SELECT v.store_id, CAST(year(s.purchase_date) AS INTEGER) AS sale_year,
         CAST(month(s.purchase_date) AS INTEGER) AS sale_month, count(*) AS total_cars_sold
  FROM sales s
  JOIN vehicles v ON v.vehicle_id = s.vehicle_id
  WHERE s.purchase_date IS NOT NULL AND EXISTS (SELECT 1 FROM stores st WHERE st.store_id = v.store_id)
  GROUP BY 1, 2, 3
  HAVING count(*) > 30
)
SELECT p.store_id, p.store_name, p.store_address, p.manager_name, m.sale_year, m.sale_month,
       m.total_cars_sold
FROM months m JOIN profile p ON p.store_id = m.store_id
)
UNION ALL
SELECT 'available_vehicles', count(*) FROM (
WITH listing AS (
  SELECT v.vehicle_id, v.brand, v.model, v.year, v.mileage, v.exterior_color, v.interior_color,
         v.seating_capacity, v.price, v.vehicle_condition, v.body_style, v.fuel_type, v.drivetrain,
         v.transmission, v.mpg, v.range_miles, s.store_name,
         concat_ws(' ', a.street_no, a.street_name,
                   CASE WHEN a.apartment_no IS NULL OR a.apartment_no = '' THEN '' ELSE '#' || a.apartment_no END,
                   z.city, z.state, a.zip_code) AS store_address,
         a.zip_code AS store_zip
  FROM vehicles v
  JOIN stores s ON s.store_id = v.store_id
  JOIN addresses a ON a.address_id = s.address_id
  JOIN zip_codes z ON z.zip_code = a.zip_code
  WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.vehicle_id = v.vehicle_id)
)
SELECT * FROM listing
ORDER BY lower(strip_accents(store_name)) NULLS FIRST, lower(strip_accents(brand)) NULLS FIRST,
         lower(strip_accents(model)) NULLS FIRST, vehicle_id
)
UNION ALL
SELECT 'recent_transactions', count(*) FROM (
WITH sales AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases),
details AS (
  SELECT v.store_id, s.trans_id, s.sale_price, s.purchase_date,
         u.first_name || ' ' || u.last_name AS buyer_name, u.email AS buyer_email,
         s.vehicle_id, v.brand, v.model, v.year, v.body_style, st.store_name
  FROM sales s
  JOIN user_accounts u ON u.user_id = s.buyer_id
  JOIN vehicles v ON v.vehicle_id = s.vehicle_id
  JOIN stores st ON st.store_id = v.store_id
)
SELECT trans_id, sale_price, purchase_date, buyer_name, buyer_email, vehicle_id, brand, model,
       year, body_style, store_name
FROM details
ORDER BY purchase_date DESC NULLS LAST, trans_id DESC
LIMIT 75
)
UNION ALL
SELECT 'store_zips', count(*) FROM (
SELECT DISTINCT z.zip_code, z.city, z.state
FROM stores s
JOIN addresses a ON a.address_id = s.address_id
JOIN zip_codes z ON z.zip_code = a.zip_code
ORDER BY z.zip_code
)
