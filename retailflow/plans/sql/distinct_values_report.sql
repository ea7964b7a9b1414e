-- Raw values of coded columns, their cleansed form and row counts.
SELECT 'order_items' AS table_name, 'channel' AS column_name, channel AS raw_value,
       CASE WHEN channel = 'web' THEN 'Website' WHEN channel = 'app' THEN 'Mobile' ELSE channel END AS cleaned_value,
       count(*) AS row_count
FROM order_items GROUP BY channel
UNION ALL SELECT 'order_items', 'coupon_code', coupon_code, lower(trim(coupon_code)), count(*)
FROM order_items GROUP BY coupon_code
UNION ALL SELECT 'order_items', 'unit_price_currency', unit_price_currency, unit_price_currency, count(*)
FROM order_items GROUP BY unit_price_currency
UNION ALL SELECT 'order_returns', 'reason', reason, upper(replace(trim(reason), 'ß', 'SS')), count(*)
FROM order_returns GROUP BY reason
UNION ALL SELECT 'order_shipments', 'carrier', carrier, upper(replace(trim(carrier), 'ß', 'SS')), count(*)
FROM order_shipments GROUP BY carrier
UNION ALL SELECT 'products', 'material', material,
       CASE material WHEN 'Coton' THEN 'Cotton' WHEN 'Alumium' THEN 'Aluminum'
            WHEN 'Ruber' THEN 'Rubber' ELSE material END, count(*)
FROM products GROUP BY material
UNION ALL SELECT 'categories', 'category_code', category_code, upper(category_code), count(*)
FROM categories GROUP BY category_code
