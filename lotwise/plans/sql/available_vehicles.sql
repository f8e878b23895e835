WITH listing AS (
  SELECT v.vehicle_id, v.brand, v.model, v.year, v.mileage, v.exterior_color, v.interior_color,
         v.seating_capacity, v.price, v.vehicle_condition, v.body_style, v.fuel_type, v.drivetrain,
         v.transmission, v.mpg, v.range_miles, s.store_name,
         concat_ws(' ', a.street_no, a.street_name,
                   CASE WHEN a.apartment_no IS NULL OR a.apartment_no = '' THEN '' ELSE '#' || a.apartment_no END,
                   z.city, z.state, a.zip_code) AS store_address,
         a.zip_code AS store_zip
  FROM vehicles v
  JOIN stores s ON s.store_id = v.store_id
  JOIN addresses a ON a.address_id = s.address_id
  JOIN zip_codes z ON z.zip_code = a.zip_code
  WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.vehicle_id = v.vehicle_id)
)
SELECT * FROM listing
ORDER BY lower(strip_accents(store_name)) NULLS FIRST, lower(strip_accents(brand)) NULLS FIRST,
         lower(strip_accents(model)) NULLS FIRST, vehicle_id
