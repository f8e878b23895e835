WITH rows AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases),
checked AS (
  SELECT r.*,
         (r.sale_price IS NULL OR r.purchase_date IS NULL OR r.sale_price <= 0
          OR NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = r.buyer_id)
          OR NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = r.vehicle_id)) AS invalid
  FROM rows r
),
first_ok AS (SELECT vehicle_id, min(trans_id) AS first_trans FROM checked WHERE NOT invalid GROUP BY vehicle_id)
SELECT c.trans_id, c.vehicle_id,
       CASE WHEN c.invalid THEN 'invalid' WHEN f.first_trans < c.trans_id THEN 'already_sold' ELSE 'inserted' END AS status
FROM checked c LEFT JOIN first_ok f ON f.vehicle_id = c.vehicle_id
