-- Per landing file: rows, unparsable rows, rows missing references, repeats dropped.
WITH typed AS (
  SELECT *,
         (quantity IS NOT NULL AND quantity <> 'Two'
            AND NOT coalesce(regexp_full_match(trim(quantity), '-?[0-9]+')
                             AND TRY_CAST(trim(quantity) AS INTEGER) IS NOT NULL, false))
         OR (unit_price IS NOT NULL AND NOT coalesce(regexp_full_match(replace(unit_price, '$', ''), '([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                                     AND TRY_CAST(replace(unit_price, '$', '') AS DECIMAL(18,2)) IS NOT NULL, false))
         OR (discount_pct IS NOT NULL AND NOT coalesce(regexp_full_match(replace(discount_pct, '%', ''), '([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                                       AND TRY_CAST(replace(discount_pct, '%', '') AS DECIMAL(5,2)) IS NOT NULL, false))
         OR (tax_amount IS NOT NULL AND NOT coalesce(regexp_full_match(tax_amount, '([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                                     AND TRY_CAST(tax_amount AS DECIMAL(18,2)) IS NOT NULL, false))
         OR (dt IS NOT NULL AND NOT coalesce(regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL, false))
         OR (order_ts IS NOT NULL AND NOT coalesce(regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                                   AND try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
           AS unparsable
  FROM order_items),
kept AS (SELECT source_file, count(*) AS kept FROM silver_order_items_first GROUP BY source_file)
SELECT t.source_file, min(t.file_time) AS file_time, count(*) AS row_count,
       count(*) FILTER (WHERE unparsable) AS unparsable_rows,
       count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL) AS missing_ref_rows,
       count(*) - coalesce(max(k.kept), 0) AS dropped_repeat_rows
FROM typed t LEFT JOIN kept k USING (source_file)
GROUP BY t.source_file
