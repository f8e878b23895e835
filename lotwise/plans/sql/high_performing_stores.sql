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
