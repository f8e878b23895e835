WITH profile AS (
  SELECT s.store_id, s.store_name,
         concat_ws(' ', a.street_no, a.street_name,
                   CASE WHEN a.apartment_no IS NULL THEN '' ELSE '#' || a.apartment_no END,
                   z.city, z.state, a.zip_code) AS store_address,
         u.first_name || ' ' || u.last_name AS manager_name
  FROM stores s
  JOIN addresses a ON a.address_id = s.address_id
  JOIN zip_codes z ON z.zip_code = a.zip_code
  JOIN user_accounts u ON u.user_id = s.manager_id
)
SELECT store_id, store_name, store_address, manager_name FROM profile
