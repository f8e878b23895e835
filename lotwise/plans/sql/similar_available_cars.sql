WITH cars AS (
  SELECT vehicle_id, price, year, mileage, store_id, lower(strip_accents(body_style)) AS style,
         vehicle_id IN (SELECT vehicle_id FROM purchases WHERE vehicle_id IS NOT NULL) AS sold
  FROM vehicles
  WHERE price IS NOT NULL AND year IS NOT NULL AND mileage IS NOT NULL
), available AS (
  SELECT c.* FROM cars c JOIN stores USING (store_id) JOIN addresses USING (address_id) JOIN zip_codes USING (zip_code)
  WHERE NOT sold
), pairs AS (
  SELECT s.vehicle_id, a.vehicle_id AS similar_vehicle_id,
         CAST(abs(s.price - a.price) + 2000 * abs(s.year - a.year) + 0.10 * abs(s.mileage - a.mileage) AS DECIMAL(18, 2)) AS distance
  FROM cars s JOIN available a USING (style)
  WHERE s.sold
)
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY distance, similar_vehicle_id) AS similar_rank,
       similar_vehicle_id, distance
FROM pairs
QUALIFY similar_rank <= 5
