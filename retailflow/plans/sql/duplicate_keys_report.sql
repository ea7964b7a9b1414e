-- Natural keys occurring in two or more raw rows, per feed.
SELECT 'brands' AS table_name, brand_code AS key_value, count(*) AS occurrences
FROM brands WHERE brand_code IS NOT NULL GROUP BY brand_code HAVING count(*) > 1
UNION ALL SELECT 'categories', category_code, count(*) FROM categories
  WHERE category_code IS NOT NULL GROUP BY category_code HAVING count(*) > 1
UNION ALL SELECT 'calendar_days', date, count(*) FROM calendar_days
  WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM products
  WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'customers', customer_id, count(*) FROM customers
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_id || '|' || item_seq, count(*) FROM order_items
  WHERE order_id IS NOT NULL AND item_seq IS NOT NULL GROUP BY order_id, item_seq HAVING count(*) > 1
UNION ALL SELECT 'order_returns', order_id, count(*) FROM order_returns
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_shipments', order_id || '|' || shipment_id, count(*) FROM order_shipments
  WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL GROUP BY order_id, shipment_id HAVING count(*) > 1
