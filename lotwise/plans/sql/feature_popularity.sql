WITH named AS (SELECT feature_id, feature_name, min(feature_id) OVER (PARTITION BY lower(strip_accents(feature_name))) AS first_id FROM vehicle_features),
carried AS (
  SELECT DISTINCT n.first_id, v.vehicle_id, EXISTS (SELECT 1 FROM purchases p WHERE p.vehicle_id = v.vehicle_id) AS sold
  FROM vehicle_feature_map m JOIN named n USING (feature_id) JOIN vehicles v USING (vehicle_id)
)
SELECT n.feature_id, n.feature_name, count(c.vehicle_id) FILTER (WHERE NOT c.sold) AS available_cars,
       count(c.vehicle_id) FILTER (WHERE c.sold) AS sold_cars
FROM named n LEFT JOIN carried c ON c.first_id = n.feature_id
WHERE n.feature_id = n.first_id
GROUP BY 1, 2
