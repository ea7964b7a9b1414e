-- Row and column counts of the eight raw feeds.
SELECT 'brands' AS table_name, count(*) AS row_count, 4 AS column_count FROM brands
UNION ALL SELECT 'categories', count(*), 3 FROM categories
UNION ALL SELECT 'calendar_days', count(*), 6 FROM calendar_days
UNION ALL SELECT 'products', count(*), 13 FROM products
UNION ALL SELECT 'customers', count(*), 6 FROM customers
UNION ALL SELECT 'order_items', count(*), 16 FROM order_items
UNION ALL SELECT 'order_returns', count(*), 6 FROM order_returns
UNION ALL SELECT 'order_shipments', count(*), 6 FROM order_shipments
