-- Weekend versus weekday sales per currency.
SELECT currency, weekend_sales, weekday_sales,
       CASE WHEN weekend_sales + weekday_sales <> 0
            THEN CAST(weekend_sales AS DOUBLE) / CAST(weekend_sales + weekday_sales AS DOUBLE) END AS weekend_share
FROM (SELECT unit_price_currency AS currency,
             CAST(coalesce(sum(net_amount) FILTER (WHERE dayname(transaction_date) IN ('Saturday', 'Sunday')), 0) AS DECIMAL(28,2)) AS weekend_sales,
             CAST(coalesce(sum(net_amount) FILTER (WHERE dayname(transaction_date) NOT IN ('Saturday', 'Sunday')), 0) AS DECIMAL(28,2)) AS weekday_sales
      FROM gold_fact_order_items WHERE transaction_date IS NOT NULL GROUP BY unit_price_currency) s
