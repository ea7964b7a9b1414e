-- When each order-line column first and last carried values, and in how many files.
WITH long AS (
  UNPIVOT (SELECT source_file, file_time, order_id, item_seq, dt, order_ts, customer_id, product_id,
                  quantity, unit_price_currency, unit_price, discount_pct, tax_amount, channel,
                  coupon_code, gift_note FROM order_items)
  ON COLUMNS(* EXCLUDE (source_file, file_time)) INTO NAME column_name VALUE v)
SELECT column_name, min(file_time) AS first_file_time, max(file_time) AS last_file_time,
       count(DISTINCT source_file) AS files_with_values,
       (SELECT count(DISTINCT source_file) FROM order_items) AS total_files
FROM long GROUP BY column_name
UNION ALL
SELECT c, NULL, NULL, 0, (SELECT count(DISTINCT source_file) FROM order_items)
FROM (VALUES ('order_id'), ('item_seq'), ('dt'), ('order_ts'), ('customer_id'), ('product_id'),
             ('quantity'), ('unit_price_currency'), ('unit_price'), ('discount_pct'),
             ('tax_amount'), ('channel'), ('coupon_code'), ('gift_note')) AS t(c)
WHERE c NOT IN (SELECT column_name FROM long)
