-- Hourly lines and units, dropping rows more than 48 hours behind earlier landing batches.
WITH t AS (
  SELECT file_time, unit_price_currency, try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN quantity = 'Two' THEN 2
              WHEN regexp_full_match(trim(quantity), '-?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER)
         END AS qty
  FROM order_items
  WHERE regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
b AS (SELECT file_time, max(ts) AS batch_max FROM t GROUP BY file_time),
m AS (SELECT file_time,
             max(batch_max) OVER (ORDER BY file_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 48 HOUR AS lim
      FROM b)
SELECT date_trunc('hour', t.ts) AS window_start, t.unit_price_currency AS currency,
       count(*) AS lines, CAST(sum(t.qty) AS BIGINT) AS units
FROM t JOIN m USING (file_time)
WHERE m.lim IS NULL OR t.ts >= m.lim
GROUP BY ALL
