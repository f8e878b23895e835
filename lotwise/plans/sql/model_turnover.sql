WITH rows AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases),
valid AS (
  SELECT r.* FROM rows r
  WHERE r.sale_price > 0 AND r.purchase_date IS NOT NULL
    AND EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = r.buyer_id)
    AND EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = r.vehicle_id)
),
accepted AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY trans_id) = 1),
cars AS (
  SELECT *, lower(strip_accents(brand)) AS b, lower(strip_accents(model)) AS m FROM vehicles WHERE brand IS NOT NULL AND model IS NOT NULL
)
SELECT arg_min(c.brand, c.vehicle_id) AS brand, arg_min(c.model, c.vehicle_id) AS model, count(a.trans_id) AS cars_sold,
       median(greatest(a.purchase_date - CAST(c.created_stamp AS DATE), 0)) FILTER (WHERE a.trans_id IS NOT NULL) AS median_days_to_sell,
       median(CAST(c.price - a.sale_price AS DOUBLE) / CAST(c.price AS DOUBLE)) FILTER (WHERE c.price > 0 AND a.trans_id IS NOT NULL) AS median_discount,
       count(*) FILTER (WHERE c.vehicle_id NOT IN (SELECT vehicle_id FROM purchases WHERE vehicle_id IS NOT NULL)) AS available_cars
FROM cars c LEFT JOIN accepted a USING (vehicle_id)
GROUP BY c.b, c.m
HAVING count(a.trans_id) > 0
