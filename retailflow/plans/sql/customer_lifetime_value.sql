-- Per customer and currency: first and last order dates, orders, lines, net total.
SELECT customer_id, unit_price_currency AS currency,
       min(transaction_date) AS first_order_date, max(transaction_date) AS last_order_date,
       count(DISTINCT transaction_id) AS orders, count(*) AS lines,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_total
FROM gold_fact_order_items WHERE customer_id IS NOT NULL
GROUP BY customer_id, unit_price_currency
