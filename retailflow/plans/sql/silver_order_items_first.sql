-- Order lines deduplicated first-wins per (order_id, item_seq), then cleansed.
SELECT order_id, item_seq, dt, order_ts, customer_id, product_id,
       CASE WHEN quantity = 'Two' THEN 2
            WHEN regexp_full_match(trim(quantity), '-?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER)
       END AS quantity,
       unit_price_currency,
       CASE WHEN regexp_full_match(replace(unit_price, '$', ''), '([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(replace(unit_price, '$', '') AS DECIMAL(18,2)) END AS unit_price,
       CASE WHEN regexp_full_match(replace(discount_pct, '%', ''), '([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(replace(discount_pct, '%', '') AS DECIMAL(5,2)) END AS discount_pct,
       tax_amount,
       CASE WHEN channel = 'web' THEN 'Website' WHEN channel = 'app' THEN 'Mobile' ELSE channel END AS channel,
       lower(trim(coupon_code)) AS coupon_code,
       source_file
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY order_id, item_seq
           ORDER BY file_time NULLS FIRST, source_file NULLS FIRST, quantity NULLS FIRST,
                    unit_price NULLS FIRST, discount_pct NULLS FIRST, tax_amount NULLS FIRST,
                    -- remaining ties break on every column, as the jobs do
                    order_id NULLS FIRST, item_seq NULLS FIRST, dt NULLS FIRST, order_ts NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price_currency NULLS FIRST, unit_price NULLS FIRST, discount_pct NULLS FIRST, tax_amount NULLS FIRST, channel NULLS FIRST, coupon_code NULLS FIRST, source_file NULLS FIRST, file_time NULLS FIRST) AS rn
  FROM (
    SELECT order_id,
           CASE WHEN regexp_full_match(item_seq, '-?[0-9]+') THEN TRY_CAST(item_seq AS INTEGER) END AS item_seq,
           CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS dt,
           CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END AS order_ts,
           customer_id, product_id, quantity, unit_price_currency, unit_price, discount_pct,
           CASE WHEN regexp_full_match(tax_amount, '([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(tax_amount AS DECIMAL(18,2)) END AS tax_amount,
           channel, coupon_code, source_file, file_time
    FROM order_items
  ) typed
) ranked
WHERE rn = 1
