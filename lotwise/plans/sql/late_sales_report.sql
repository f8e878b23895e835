WITH sales AS (SELECT DISTINCT trans_id, vehicle_id, purchase_date, created_stamp FROM purchases WHERE purchase_date IS NOT NULL),
delays AS (
  SELECT v.store_id, s.purchase_date, CAST(CAST(s.created_stamp AS DATE) - s.purchase_date AS INTEGER) AS delay
  FROM sales s JOIN vehicles v USING (vehicle_id)
  WHERE v.store_id IN (SELECT store_id FROM stores)
)
SELECT store_id, CAST(year(purchase_date) AS INTEGER) AS sale_year, CAST(month(purchase_date) AS INTEGER) AS sale_month,
       count(*) AS total_sales, count(*) FILTER (WHERE delay > 7) AS late_sales, max(delay) AS longest_delay_days
FROM delays
GROUP BY 1, 2, 3
