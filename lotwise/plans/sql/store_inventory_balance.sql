WITH cars AS (
  SELECT v.store_id, count(*) AS total_cars,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM purchases p WHERE p.vehicle_id = v.vehicle_id)) AS sold_cars
  FROM vehicles v GROUP BY v.store_id
)
SELECT s.store_id, coalesce(c.total_cars, 0) AS total_cars,
       coalesce(c.total_cars, 0) - coalesce(c.sold_cars, 0) AS available_cars,
       coalesce(c.sold_cars, 0) AS sold_cars
FROM stores s LEFT JOIN cars c ON c.store_id = s.store_id
