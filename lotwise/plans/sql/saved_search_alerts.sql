WITH listing AS (
  SELECT v.vehicle_id, v.created_stamp, v.brand, v.model, v.year, v.price, v.body_style, a.zip_code AS store_zip
  FROM vehicles v
  JOIN stores s ON s.store_id = v.store_id
  JOIN addresses a ON a.address_id = s.address_id
  JOIN zip_codes z ON z.zip_code = a.zip_code
  WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.vehicle_id = v.vehicle_id)
    AND CAST(v.created_stamp AS DATE) = DATE '2026-06-30'
),
bounds AS (
  SELECT search_seq, requested_at,
         nullif(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), '') AS zip,
         nullif(lower(regexp_replace(text, '^\s+|\s+$', '', 'g')), '') AS needle,
         nullif(body_style, '') AS body,
         nullif(TRY_CAST(regexp_replace(min_price, '^\s+|\s+$', '', 'g') AS DOUBLE), 0) AS lo,
         nullif(TRY_CAST(regexp_replace(max_price, '^\s+|\s+$', '', 'g') AS DOUBLE), 0) AS hi,
         nullif(TRY_CAST(regexp_replace(year_from, '^\s+|\s+$', '', 'g') AS DOUBLE), 0) AS ylo,
         nullif(TRY_CAST(regexp_replace(year_to, '^\s+|\s+$', '', 'g') AS DOUBLE), 0) AS yhi,
         regexp_full_match(regexp_replace(min_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS lo_ok,
         regexp_full_match(regexp_replace(max_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS hi_ok,
         regexp_full_match(regexp_replace(year_from, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ylo_ok,
         regexp_full_match(regexp_replace(year_to, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS yhi_ok
  FROM search_requests
)
SELECT b.search_seq, row_number() OVER (PARTITION BY b.search_seq ORDER BY l.created_stamp DESC, l.vehicle_id DESC) AS alert_rank,
       l.vehicle_id, count(*) OVER (PARTITION BY b.search_seq) AS new_matches
FROM bounds b
JOIN listing l
  ON (b.zip IS NULL OR l.store_zip = b.zip)
 AND (b.needle IS NULL OR contains(lower(coalesce(l.brand, '') || ' ' || coalesce(l.model, '')), b.needle))
 AND (b.body IS NULL OR l.body_style = b.body)
 AND (b.lo IS NULL OR NOT coalesce(b.lo_ok, false) OR coalesce(l.price, 0) >= b.lo)
 AND (b.hi IS NULL OR NOT coalesce(b.hi_ok, false) OR coalesce(l.price, 0) <= b.hi)
 AND (b.ylo IS NULL OR NOT coalesce(b.ylo_ok, false) OR coalesce(l.year, 0) >= b.ylo)
 AND (b.yhi IS NULL OR NOT coalesce(b.yhi_ok, false) OR coalesce(l.year, 0) <= b.yhi)
 AND l.created_stamp > b.requested_at
QUALIFY alert_rank <= 10
