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
