-- Each customer's earliest order, the smallest id at that time, and that order's first landing.
-- Every customer keeps a row; the id is null only when no row at that time names one.
WITH v AS (
  SELECT customer_id, order_id, try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') AS ts, file_time
  FROM order_items
  WHERE customer_id IS NOT NULL
    AND regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
first_ts AS (SELECT customer_id, min(ts) AS ts FROM v GROUP BY customer_id),
pick AS (SELECT v.customer_id, min(v.order_id) AS order_id, f.ts
         FROM v JOIN first_ts f ON v.customer_id = f.customer_id AND v.ts = f.ts
         GROUP BY v.customer_id, f.ts),
landed AS (SELECT order_id, min(file_time) AS first_landed_at FROM v GROUP BY order_id)
SELECT p.customer_id, p.order_id AS first_order_id, p.ts AS first_order_ts, l.first_landed_at
FROM pick p JOIN landed l ON l.order_id IS NOT DISTINCT FROM p.order_id
