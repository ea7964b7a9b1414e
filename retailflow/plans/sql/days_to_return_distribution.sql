-- Returns per day count with the cumulative share.
SELECT return_days, returns,
       CAST(sum(returns) OVER (ORDER BY return_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / sum(returns) OVER () AS cumulative_share
FROM (SELECT return_days, count(*) AS returns FROM gold_fact_order_returns
      WHERE return_days IS NOT NULL GROUP BY return_days) d
