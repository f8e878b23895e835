WITH sold AS (
  SELECT vehicle_id, min(trans_id) AS first_trans_id, count(DISTINCT trans_id) AS sale_count
  FROM purchases GROUP BY vehicle_id
)
SELECT v.vehicle_id, v.store_id, s.vehicle_id IS NOT NULL AS is_sold, s.first_trans_id,
       coalesce(s.sale_count, 0) AS sale_count
FROM vehicles v LEFT JOIN sold s ON s.vehicle_id = v.vehicle_id
