-- Return fact dated by the order, with both policy flags.
SELECT CAST(strftime(order_dt, '%Y%m%d') AS INTEGER) AS date_id,
       return_ts AS return_date, order_dt AS order_date, order_id AS transaction_id, reason,
       CAST(date_diff('day', order_dt, CAST(return_ts AS DATE)) AS INTEGER) AS return_days,
       CASE WHEN date_diff('day', order_dt, CAST(return_ts AS DATE)) <= 15 THEN 1 ELSE 0 END AS within_policy,
       CASE WHEN date_diff('day', order_dt, CAST(return_ts AS DATE)) > 15 THEN 1 ELSE 0 END AS is_late_return
FROM silver_order_returns
