WITH sales AS (SELECT DISTINCT trans_id, buyer_id, vehicle_id, sale_price, purchase_date FROM purchases),
details AS (
  SELECT s.trans_id, s.sale_price, s.purchase_date,
         u.first_name || ' ' || u.last_name AS buyer_name, u.email AS buyer_email,
         v.brand, v.model, v.year, v.body_style, st.store_name
  FROM sales s
  JOIN user_accounts u ON u.user_id = s.buyer_id
  JOIN vehicles v ON v.vehicle_id = s.vehicle_id
  JOIN stores st ON st.store_id = v.store_id
)
SELECT trans_id,
       coalesce(strftime(purchase_date, '%-m/%-d/%Y'), '—') AS date_text,
       coalesce(nullif(buyer_name, ''), '—') AS buyer_name,
       coalesce(buyer_email, '') AS buyer_email,
       coalesce(nullif(concat_ws(' ', nullif(brand, ''), nullif(model, ''),
                                 CASE WHEN year <> 0 THEN CAST(year AS VARCHAR) END), ''), '—') AS vehicle_text,
       coalesce(body_style, '') AS body_style,
       store_name,
       CASE WHEN sale_price IS NULL THEN '—'
            WHEN sale_price < 0 THEN '-$' || format('{:,.2f}', CAST(abs(sale_price) AS DOUBLE))
            ELSE '$' || format('{:,.2f}', CAST(sale_price AS DOUBLE)) END AS price_text
FROM details
