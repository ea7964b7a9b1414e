-- Order-line fact: amounts in decimal, discount rounded up to a whole unit.
SELECT CAST(strftime(dt, '%Y%m%d') AS INTEGER) AS date_id,
       dt AS transaction_date, order_ts AS transaction_ts, order_id AS transaction_id,
       customer_id, item_seq AS seq_no, product_id, channel, coupon_code,
       CASE WHEN coupon_code IS NOT NULL THEN 1 ELSE 0 END AS coupon_flag,
       unit_price_currency, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(18,2)) AS gross_amount,
       discount_pct AS discount_percent,
       CAST(ceil(CAST(quantity * unit_price AS DECIMAL(18,2)) * discount_pct * 0.01) AS DECIMAL(18,2)) AS discount_amount,
       tax_amount,
       CAST(CAST(quantity * unit_price AS DECIMAL(18,2))
            - CAST(ceil(CAST(quantity * unit_price AS DECIMAL(18,2)) * discount_pct * 0.01) AS DECIMAL(18,2))
            + tax_amount AS DECIMAL(18,2)) AS net_amount
FROM silver_order_items_first
