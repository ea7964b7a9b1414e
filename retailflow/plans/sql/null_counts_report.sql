-- Nulls per column of every raw feed, with the table's row count.
WITH long AS (
  SELECT 'brands' AS table_name, column_name, null_count FROM (
    UNPIVOT (SELECT count(*) - count(brand_code) AS brand_code, count(*) - count(brand_name) AS brand_name,
                    count(*) - count(category_code) AS category_code, count(*) - count(source_file) AS source_file
             FROM brands) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'categories', column_name, null_count FROM (
    UNPIVOT (SELECT count(*) - count(category_code) AS category_code, count(*) - count(category_name) AS category_name,
                    count(*) - count(source_file) AS source_file FROM categories)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'calendar_days', column_name, null_count FROM (
    UNPIVOT (SELECT count(*) - count(date) AS date, count(*) - count(year) AS year,
                    count(*) - count(day_name) AS day_name, count(*) - count(quarter) AS quarter,
                    count(*) - count(week_of_year) AS week_of_year, count(*) - count(source_file) AS source_file
             FROM calendar_days) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'products', column_name, null_count FROM (
    UNPIVOT (SELECT count(*) - count(product_id) AS product_id, count(*) - count(sku) AS sku,
                    count(*) - count(category_code) AS category_code, count(*) - count(brand_code) AS brand_code,
                    count(*) - count(color) AS color, count(*) - count(size) AS size,
                    count(*) - count(material) AS material, count(*) - count(weight_grams) AS weight_grams,
                    count(*) - count(length_cm) AS length_cm, count(*) - count(width_cm) AS width_cm,
                    count(*) - count(height_cm) AS height_cm, count(*) - count(rating_count) AS rating_count,
                    count(*) - count(source_file) AS source_file FROM products)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'customers', column_name, null_count FROM (
    UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(phone) AS phone,
                    count(*) - count(country_code) AS country_code, count(*) - count(country) AS country,
                    count(*) - count(state) AS state, count(*) - count(source_file) AS source_file
             FROM customers) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'order_items', column_name, null_count FROM (
    UNPIVOT (SELECT count(*) - count(order_id) AS order_id, count(*) - count(item_seq) AS item_seq,
                    count(*) - count(dt) AS dt, count(*) - count(order_ts) AS order_ts,
                    count(*) - count(customer_id) AS customer_id, count(*) - count(product_id) AS product_id,
                    count(*) - count(quantity) AS quantity,
                    count(*) - count(unit_price_currency) AS unit_price_currency,
                    count(*) - count(unit_price) AS unit_price, count(*) - count(discount_pct) AS discount_pct,
                    count(*) - count(tax_amount) AS tax_amount, count(*) - count(channel) AS channel,
                    count(*) - count(coupon_code) AS coupon_code, count(*) - count(gift_note) AS gift_note,
                    count(*) - count(source_file) AS source_file, count(*) - count(file_time) AS file_time
             FROM order_items) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'order_returns', column_name, null_count FROM (
    UNPIVOT (SELECT count(*) - count(order_id) AS order_id, count(*) - count(order_dt) AS order_dt,
                    count(*) - count(return_ts) AS return_ts, count(*) - count(reason) AS reason,
                    count(*) - count(source_file) AS source_file, count(*) - count(file_time) AS file_time
             FROM order_returns) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'order_shipments', column_name, null_count FROM (
    UNPIVOT (SELECT count(*) - count(shipment_id) AS shipment_id, count(*) - count(order_id) AS order_id,
                    count(*) - count(order_dt) AS order_dt, count(*) - count(carrier) AS carrier,
                    count(*) - count(source_file) AS source_file, count(*) - count(file_time) AS file_time
             FROM order_shipments) ON COLUMNS(*) INTO NAME column_name VALUE null_count)),
sizes AS (
  SELECT 'brands' AS table_name, count(*) AS row_count FROM brands
  UNION ALL SELECT 'categories', count(*) FROM categories
  UNION ALL SELECT 'calendar_days', count(*) FROM calendar_days
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'customers', count(*) FROM customers
  UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'order_returns', count(*) FROM order_returns
  UNION ALL SELECT 'order_shipments', count(*) FROM order_shipments)
SELECT l.table_name, l.column_name, CAST(l.null_count AS BIGINT) AS null_count, s.row_count
FROM long l JOIN sizes s USING (table_name)
