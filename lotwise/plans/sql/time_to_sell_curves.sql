WITH rows AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases),
valid AS (
  SELECT r.* FROM rows r
  WHERE r.sale_price > 0 AND r.purchase_date IS NOT NULL
    AND EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = r.buyer_id)
    AND EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = r.vehicle_id)
),
accepted AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY trans_id) = 1),
cars AS (
  SELECT vehicle_id, CAST(created_stamp AS DATE) AS listed, first_value(brand) OVER g AS brand, first_value(model) OVER g AS model
  FROM vehicles WHERE brand IS NOT NULL AND model IS NOT NULL
  WINDOW g AS (PARTITION BY lower(strip_accents(brand)), lower(strip_accents(model)) ORDER BY vehicle_id)
),
lasted AS (
  SELECT c.brand, c.model, a.trans_id IS NOT NULL AS is_sold, greatest(coalesce(a.purchase_date, DATE '2026-06-30') - c.listed, 0) AS days
  FROM cars c LEFT JOIN accepted a ON a.vehicle_id = c.vehicle_id AND a.purchase_date <= DATE '2026-06-30'
  WHERE c.listed <= DATE '2026-06-30'
),
by_days AS (
  SELECT brand, model, days, count(*) FILTER (WHERE is_sold) AS sold,
         sum(count(*)) OVER (PARTITION BY brand, model ORDER BY days DESC) AS at_risk
  FROM lasted GROUP BY brand, model, days
)
SELECT brand, model, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, sold,
       list_reduce(list(1 - sold / at_risk) OVER (PARTITION BY brand, model ORDER BY days), lambda x, y: x * y) AS unsold_share
FROM by_days WHERE sold > 0
