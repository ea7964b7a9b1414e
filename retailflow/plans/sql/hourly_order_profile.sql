-- Orders and sales per currency, weekday and hour of the order time.
SELECT unit_price_currency AS currency, dayname(transaction_ts) AS day_name,
       CAST(hour(transaction_ts) AS INTEGER) AS hour, count(DISTINCT transaction_id) AS orders,
       CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2)) AS sales
FROM gold_fact_order_items WHERE transaction_ts IS NOT NULL
GROUP BY ALL
