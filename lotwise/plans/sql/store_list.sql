SELECT store_id, store_name FROM stores
ORDER BY lower(strip_accents(store_name)) NULLS FIRST, store_id
