-- Daily sales and the running total per currency.
SELECT currency, transaction_date, daily_sales,
       CAST(sum(daily_sales) OVER (PARTITION BY currency ORDER BY transaction_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative_sales
FROM (SELECT unit_price_currency AS currency, transaction_date,
             CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2)) AS daily_sales
      FROM gold_fact_order_items WHERE transaction_date IS NOT NULL GROUP BY ALL) d
