WITH req AS (
  SELECT removal_seq, regexp_extract(coalesce(vehicle_ref, ''), '^\s*([+-]?[0-9]+)', 1) AS digits
  FROM removal_requests
),
parsed AS (
  SELECT removal_seq, digits = '' AS no_digits, TRY_CAST(digits AS BIGINT) AS vehicle_id FROM req
),
flags AS (
  SELECT p.*, no_digits OR p.vehicle_id = 0 AS invalid,
         EXISTS (SELECT 1 FROM purchases s WHERE s.vehicle_id = p.vehicle_id) AS sold,
         EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = p.vehicle_id) AS present
  FROM parsed p
),
first_del AS (
  SELECT vehicle_id, min(removal_seq) AS first_seq FROM flags
  WHERE NOT invalid AND NOT sold AND present GROUP BY vehicle_id
)
SELECT f.removal_seq, CASE WHEN f.invalid THEN NULL ELSE f.vehicle_id END AS vehicle_id,
       CASE WHEN f.invalid THEN 'invalid_id' WHEN f.sold THEN 'already_sold'
            WHEN NOT f.present THEN 'not_found' WHEN d.first_seq < f.removal_seq THEN 'not_found'
            ELSE 'deleted' END AS status
FROM flags f LEFT JOIN first_del d ON d.vehicle_id = f.vehicle_id
