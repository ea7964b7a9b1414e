-- Returns per order month and the share returned after the policy window.
SELECT month, returns, late_returns, unknown_days,
       CASE WHEN returns - unknown_days <> 0
            THEN CAST(late_returns AS DOUBLE) / (returns - unknown_days) END AS late_share
FROM (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS returns,
             count(*) FILTER (WHERE is_late_return = 1) AS late_returns,
             count(*) FILTER (WHERE return_days IS NULL) AS unknown_days
      FROM gold_fact_order_returns WHERE order_date IS NOT NULL GROUP BY 1) m
