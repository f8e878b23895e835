WITH rows AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases),
valid AS (
  SELECT r.* FROM rows r
  WHERE r.sale_price > 0 AND r.purchase_date IS NOT NULL
    AND EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = r.buyer_id)
    AND EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = r.vehicle_id)
),
accepted AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY trans_id) = 1),
cars AS (
  SELECT v.store_id, date_trunc('month', CAST(v.created_stamp AS DATE)) AS came,
         greatest(date_trunc('month', CAST(v.created_stamp AS DATE)), date_trunc('month', a.purchase_date)) AS went, a.trans_id
  FROM vehicles v LEFT JOIN accepted a USING (vehicle_id)
  WHERE v.store_id IN (SELECT store_id FROM stores)
),
months AS (
  SELECT store_id, unnest(generate_series(CAST(min(came) AS TIMESTAMP), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS month
  FROM cars GROUP BY store_id
)
SELECT m.store_id, CAST(year(m.month) AS INTEGER) AS stock_year, CAST(month(m.month) AS INTEGER) AS stock_month,
       count(*) FILTER (WHERE c.came < m.month AND (c.trans_id IS NULL OR c.went >= m.month)) AS opening_cars,
       count(*) FILTER (WHERE c.came = m.month) AS listed_cars,
       count(*) FILTER (WHERE c.trans_id IS NOT NULL AND c.went = m.month) AS sold_cars,
       count(*) FILTER (WHERE c.came <= m.month AND (c.trans_id IS NULL OR c.went > m.month)) AS closing_cars
FROM months m JOIN cars c USING (store_id)
GROUP BY 1, 2, 3
