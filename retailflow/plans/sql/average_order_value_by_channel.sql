-- Orders and mean order value per currency and channel.
SELECT currency, channel, count(*) AS orders, avg(CAST(value AS DOUBLE)) AS avg_order_value
FROM (SELECT transaction_id, channel, unit_price_currency AS currency, sum(net_amount) AS value
      FROM gold_fact_order_items WHERE transaction_id IS NOT NULL GROUP BY ALL) o
WHERE value IS NOT NULL
GROUP BY currency, channel
