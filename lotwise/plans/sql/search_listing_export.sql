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
SELECT vehicle_id,
       CASE WHEN regexp_replace(coalesce(brand, '') || ' ' || coalesce(model, ''), '^\s+|\s+$', '', 'g') = ''
            THEN 'ID ' || CAST(vehicle_id AS VARCHAR)
            ELSE regexp_replace(coalesce(brand, '') || ' ' || coalesce(model, ''), '^\s+|\s+$', '', 'g') END AS title,
       coalesce(CAST(mileage AS VARCHAR), '') || ' mi · ext ' || coalesce(nullif(exterior_color, ''), '—') AS details,
       year,
       CASE WHEN price IS NULL THEN '—'
            WHEN price < 0 THEN '-$' || format('{:,.2f}', CAST(abs(price) AS DOUBLE))
            ELSE '$' || format('{:,.2f}', CAST(price AS DOUBLE)) END AS price_text,
       coalesce(nullif(concat_ws(' · ', nullif(vehicle_condition, ''), nullif(body_style, '')), ''), '—') AS condition_text,
       coalesce(nullif(concat_ws(chr(10),
                nullif(concat_ws(' · ', nullif(fuel_type, ''), nullif(transmission, ''), nullif(drivetrain, '')), ''),
                CASE WHEN mpg IS NOT NULL THEN 'MPG ' || CAST(mpg AS VARCHAR) END,
                CASE WHEN range_miles IS NOT NULL THEN 'Range ' || CAST(range_miles AS VARCHAR) || ' mi' END), ''), '—') AS powertrain,
       store_name, store_address
FROM listing
WHERE store_zip = '30501'
  AND contains(lower(coalesce(brand, '') || ' ' || coalesce(model, '')), 'ar')
  AND body_style = 'SUV'
  AND coalesce(price, 0) >= 20000 AND coalesce(price, 0) <= 45000
  AND coalesce(year, 0) >= 2018
ORDER BY lower(strip_accents(store_name)) NULLS FIRST, lower(strip_accents(brand)) NULLS FIRST,
         lower(strip_accents(model)) NULLS FIRST, vehicle_id
