WITH sales AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases)
SELECT v.store_id, CASE lower(strip_accents(v.body_style))
      WHEN 'sedan' THEN 'sedan' WHEN 'suv' THEN 'SUV' WHEN 'truck' THEN 'truck'
      WHEN 'van' THEN 'van' WHEN 'coupe' THEN 'coupe' WHEN 'hatchback' THEN 'hatchback'
      ELSE v.body_style END AS body_style,
       CAST(year(s.purchase_date) AS INTEGER) AS sale_year,
       CAST(month(s.purchase_date) AS INTEGER) AS sale_month, count(*) AS cars_sold
FROM sales s
JOIN vehicles v ON v.vehicle_id = s.vehicle_id
WHERE s.purchase_date IS NOT NULL AND EXISTS (SELECT 1 FROM stores st WHERE st.store_id = v.store_id)
GROUP BY 1, 2, 3, 4
