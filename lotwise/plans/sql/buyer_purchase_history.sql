WITH rows AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases),
valid AS (
  SELECT r.* FROM rows r
  WHERE r.sale_price > 0 AND r.purchase_date IS NOT NULL
    AND EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = r.buyer_id)
    AND EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = r.vehicle_id)
),
accepted AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY trans_id) = 1)
SELECT a.buyer_id, u.first_name || ' ' || u.last_name AS buyer_name, u.user_role,
       row_number() OVER (PARTITION BY a.buyer_id ORDER BY a.purchase_date, a.trans_id) AS purchase_number,
       a.trans_id, a.vehicle_id, a.purchase_date, a.sale_price
FROM accepted a JOIN user_accounts u ON u.user_id = a.buyer_id
