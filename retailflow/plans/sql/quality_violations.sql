-- Raw dimension rows that break a cleansing rule, one row per rule.
SELECT 'customers' AS table_name, 'null_customer_id' AS rule, customer_id AS row_id, source_file
FROM customers WHERE customer_id IS NULL
UNION ALL SELECT 'customers', 'null_phone', customer_id, source_file FROM customers WHERE phone IS NULL
UNION ALL SELECT 'products', 'negative_rating_count', product_id, source_file FROM products
  WHERE regexp_full_match(rating_count, '-?[0-9]+') AND TRY_CAST(rating_count AS DECIMAL(38,0)) < 0
