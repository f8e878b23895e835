WITH f AS (
  SELECT vehicle_id, vehicle_condition, body_style, fuel_type, drivetrain, transmission,
         lower(strip_accents(vehicle_condition)) AS kc, lower(strip_accents(body_style)) AS kb,
         lower(strip_accents(fuel_type)) AS kf, lower(strip_accents(drivetrain)) AS kd,
         lower(strip_accents(transmission)) AS kt
  FROM vehicles
)
SELECT vehicle_id,
  CASE kc WHEN 'certified pre-owned' THEN 'certified pre-owned' WHEN 'no accidents' THEN 'no accidents'
          WHEN 'clean title' THEN 'clean title' WHEN 'one owner' THEN 'one owner' ELSE vehicle_condition END AS vehicle_condition,
  CASE kb WHEN 'sedan' THEN 'sedan' WHEN 'suv' THEN 'SUV' WHEN 'truck' THEN 'truck' WHEN 'van' THEN 'van'
          WHEN 'coupe' THEN 'coupe' WHEN 'hatchback' THEN 'hatchback' ELSE body_style END AS body_style,
  CASE kf WHEN 'ev' THEN 'EV' WHEN 'phev' THEN 'PHEV' WHEN 'hybrid' THEN 'hybrid' WHEN 'gas' THEN 'gas'
          WHEN 'diesel' THEN 'diesel' WHEN 'hydrogen' THEN 'hydrogen' ELSE fuel_type END AS fuel_type,
  CASE kd WHEN '4wd' THEN '4WD' WHEN 'awd' THEN 'AWD' WHEN 'fwd' THEN 'FWD' WHEN 'rwd' THEN 'RWD' ELSE drivetrain END AS drivetrain,
  CASE kt WHEN 'automatic' THEN 'automatic' WHEN 'cvt' THEN 'CVT' WHEN 'manual' THEN 'manual' ELSE transmission END AS transmission,
  coalesce(kc IN ('certified pre-owned', 'no accidents', 'clean title', 'one owner')
       AND kb IN ('sedan', 'suv', 'truck', 'van', 'coupe', 'hatchback')
       AND kf IN ('ev', 'phev', 'hybrid', 'gas', 'diesel', 'hydrogen')
       AND kd IN ('4wd', 'awd', 'fwd', 'rwd')
       AND kt IN ('automatic', 'cvt', 'manual'), false) AS all_declared
FROM f
