-- Earliest and latest parsed dates and times of each fact feed.
WITH p AS (
  SELECT 'order_items' AS t, 'dt' AS c, dt AS raw,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS v
  FROM order_items
  UNION ALL SELECT 'order_items', 'order_ts', order_ts,
         CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END
  FROM order_items
  UNION ALL SELECT 'order_items', 'file_time', CAST(file_time AS VARCHAR), file_time FROM order_items
  UNION ALL SELECT 'order_returns', 'order_dt', order_dt,
         CASE WHEN regexp_full_match(order_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(CAST(try_strptime(order_dt, '%Y-%m-%d') AS DATE) AS TIMESTAMP) END
  FROM order_returns
  UNION ALL SELECT 'order_returns', 'return_ts', return_ts,
         CASE WHEN regexp_full_match(return_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(return_ts, '%Y-%m-%d %H:%M:%S') END
  FROM order_returns
  UNION ALL SELECT 'order_returns', 'file_time', CAST(file_time AS VARCHAR), file_time FROM order_returns
  UNION ALL SELECT 'order_shipments', 'order_dt', order_dt,
         CASE WHEN regexp_full_match(order_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(CAST(try_strptime(order_dt, '%Y-%m-%d') AS DATE) AS TIMESTAMP) END
  FROM order_shipments
  UNION ALL SELECT 'order_shipments', 'file_time', CAST(file_time AS VARCHAR), file_time FROM order_shipments)
SELECT t AS table_name, c AS column_name, min(v) AS min_value, max(v) AS max_value,
       count(*) FILTER (WHERE raw IS NOT NULL AND v IS NULL) AS unparsed_count
FROM p GROUP BY t, c
