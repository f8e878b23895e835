SELECT DISTINCT z.zip_code, z.city, z.state
FROM stores s
JOIN addresses a ON a.address_id = s.address_id
JOIN zip_codes z ON z.zip_code = a.zip_code
ORDER BY z.zip_code
