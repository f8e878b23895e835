WITH rows AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases),
valid AS (
  SELECT r.* FROM rows r
  WHERE r.sale_price > 0 AND r.purchase_date IS NOT NULL
    AND EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = r.buyer_id)
    AND EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = r.vehicle_id)
),
accepted AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY trans_id) = 1)
SELECT v.store_id, CAST(year(a.purchase_date) AS INTEGER) AS sale_year, CAST(month(a.purchase_date) AS INTEGER) AS sale_month,
       count(*) AS valid_sales, sum(a.sale_price) AS total_sales, CAST(sum(a.sale_price) AS DOUBLE) / count(*) AS average_price
FROM accepted a JOIN vehicles v USING (vehicle_id)
WHERE v.store_id IN (SELECT store_id FROM stores)
GROUP BY 1, 2, 3
