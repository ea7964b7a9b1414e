-- Returns: one row per order, latest return time wins.
-- Upper-casing follows full Unicode case mapping, as Spark does: ß becomes SS.
SELECT order_id, order_dt, return_ts, upper(replace(trim(reason), 'ß', 'SS')) AS reason, source_file
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY order_id
           ORDER BY return_ts DESC NULLS LAST, file_time DESC NULLS LAST,
                    source_file DESC NULLS LAST, reason ASC NULLS FIRST,
                    order_id NULLS FIRST, order_dt NULLS FIRST, return_ts NULLS FIRST, reason NULLS FIRST,
                    source_file NULLS FIRST, file_time NULLS FIRST) AS rn
  FROM (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(order_dt, '%Y-%m-%d') AS DATE) END AS order_dt,
           CASE WHEN regexp_full_match(return_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(return_ts, '%Y-%m-%d %H:%M:%S') END AS return_ts,
           reason, source_file, file_time
    FROM order_returns
  ) typed
) ranked
WHERE rn = 1
