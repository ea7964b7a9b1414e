-- Sales per channel and share of the currency's sales.
SELECT currency, channel, sales,
       CASE WHEN sum(sales) OVER (PARTITION BY currency) <> 0
            THEN CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY currency) AS DOUBLE)
       END AS share
FROM (SELECT unit_price_currency AS currency, channel,
             CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales
      FROM gold_fact_order_items GROUP BY ALL) s
