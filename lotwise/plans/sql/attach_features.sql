SELECT m.feature_id, m.vehicle_id,
       CASE WHEN EXISTS (SELECT 1 FROM vehicle_features f WHERE f.feature_id = m.feature_id)
             AND EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = m.vehicle_id)
            THEN 'inserted' ELSE 'invalid' END AS status,
       count(*) AS copies, min(m.created_stamp) AS first_stamp
FROM vehicle_feature_map m
GROUP BY m.feature_id, m.vehicle_id
