-- Net sales and line count per currency.
SELECT unit_price_currency AS currency, CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_sales,
       count(*) AS line_count
FROM gold_fact_order_items
GROUP BY unit_price_currency
