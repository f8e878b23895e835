SELECT v.vehicle_id, v.brand, v.model, v.year, v.price, v.body_style, v.fuel_type, s.store_name
FROM vehicles v JOIN stores s ON s.store_id = v.store_id
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.vehicle_id = v.vehicle_id)
ORDER BY lower(strip_accents(store_name)) NULLS FIRST, lower(strip_accents(brand)) NULLS FIRST,
         lower(strip_accents(model)) NULLS FIRST, vehicle_id
