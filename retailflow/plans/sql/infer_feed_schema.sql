-- Column types inferred from the order-line files of the first 30 landing times.
WITH cut AS (SELECT max(file_time) AS c
             FROM (SELECT DISTINCT file_time FROM order_items ORDER BY file_time LIMIT 30) f),
long AS (
  UNPIVOT (SELECT order_id, item_seq, dt, order_ts, customer_id, product_id, quantity,
                  unit_price_currency, unit_price, discount_pct, tax_amount, channel, coupon_code,
                  gift_note
           FROM order_items WHERE file_time <= (SELECT c FROM cut))
  ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name,
       CASE WHEN bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+[.][0-9]+') AND TRY_CAST(v AS DOUBLE) IS NOT NULL) THEN 'double'
            WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL) THEN 'date'
            WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                          AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       CAST(list_position(['order_id', 'item_seq', 'dt', 'order_ts', 'customer_id', 'product_id',
                           'quantity', 'unit_price_currency', 'unit_price', 'discount_pct',
                           'tax_amount', 'channel', 'coupon_code', 'gift_note'], column_name) AS INTEGER) AS position
FROM long GROUP BY column_name
