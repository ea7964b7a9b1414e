-- Weekly sales with growth over the previous calendar week.
SELECT w.currency, w.week_start, w.sales, p.sales AS prev_sales,
       CASE WHEN p.sales IS NOT NULL AND p.sales <> 0
            THEN CAST(w.sales - p.sales AS DOUBLE) / CAST(p.sales AS DOUBLE) END AS growth
FROM (SELECT unit_price_currency AS currency,
             CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
             CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2)) AS sales
      FROM gold_fact_order_items WHERE transaction_date IS NOT NULL GROUP BY ALL) w
LEFT JOIN (SELECT unit_price_currency AS currency,
                  CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
                  CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2)) AS sales
           FROM gold_fact_order_items WHERE transaction_date IS NOT NULL GROUP BY ALL) p
  ON w.currency IS NOT DISTINCT FROM p.currency AND p.week_start = w.week_start - INTERVAL 7 DAY
