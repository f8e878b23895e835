SELECT v.store_id, s.store_name,
       row_number() OVER (PARTITION BY v.store_id ORDER BY v.created_stamp, v.vehicle_id) AS age_rank,
       v.vehicle_id, v.brand, v.model, v.year, v.price,
       CAST(DATE '2026-06-30' - CAST(v.created_stamp AS DATE) AS INTEGER) AS days_on_lot
FROM vehicles v JOIN stores s USING (store_id)
WHERE CAST(v.created_stamp AS DATE) <= DATE '2026-06-30'
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.vehicle_id = v.vehicle_id)
