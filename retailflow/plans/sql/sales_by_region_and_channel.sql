-- Net sales and orders per customer region, channel and currency.
SELECT c.region, i.channel, i.unit_price_currency AS currency,
       CAST(sum(i.net_amount) AS DECIMAL(28,2)) AS sales, count(DISTINCT i.transaction_id) AS orders
FROM gold_fact_order_items i
LEFT JOIN (SELECT customer_id, min(region) AS region FROM gold_dim_customers_rows
           GROUP BY customer_id) c ON i.customer_id = c.customer_id
GROUP BY ALL
