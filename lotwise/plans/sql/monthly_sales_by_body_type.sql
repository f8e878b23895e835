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
