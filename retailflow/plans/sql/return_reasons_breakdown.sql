-- Returns per cleansed reason with share and average days.
SELECT reason, count(*) AS returns,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
       avg(CAST(return_days AS DOUBLE)) AS avg_return_days
FROM gold_fact_order_returns GROUP BY reason
