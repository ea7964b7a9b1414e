-- Shipments: one row per (order_id, shipment_id), first arrival wins.
SELECT shipment_id, order_id, order_dt, upper(replace(trim(carrier), 'ß', 'SS')) AS carrier, source_file
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY order_id, shipment_id
           ORDER BY file_time NULLS FIRST, source_file NULLS FIRST, carrier NULLS FIRST,
                    shipment_id NULLS FIRST, order_id NULLS FIRST, order_dt NULLS FIRST, carrier NULLS FIRST,
                    source_file NULLS FIRST, file_time NULLS FIRST) AS rn
  FROM (
    SELECT shipment_id, order_id,
           CASE WHEN regexp_full_match(order_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(order_dt, '%Y-%m-%d') AS DATE) END AS order_dt,
           carrier, source_file, file_time
    FROM order_shipments
  ) typed
) ranked
WHERE rn = 1
