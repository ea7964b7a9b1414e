-- The summary of lines landed before 2025-12-15, refreshed over the 31 dates ending at the latest date.
WITH early AS (
  SELECT date_id, unit_price_currency AS currency,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(gross_amount) AS DECIMAL(28,2)) AS total_gross_amount,
         CAST(sum(discount_amount) AS DECIMAL(28,2)) AS total_discount_amount,
         CAST(sum(tax_amount) AS DECIMAL(28,2)) AS total_tax_amount,
         CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_amount
  FROM gold_fact_order_items_early GROUP BY ALL),
latest AS (SELECT max(transaction_date) AS m FROM gold_fact_order_items),
fresh AS (
  SELECT date_id, unit_price_currency AS currency,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(gross_amount) AS DECIMAL(28,2)) AS total_gross_amount,
         CAST(sum(discount_amount) AS DECIMAL(28,2)) AS total_discount_amount,
         CAST(sum(tax_amount) AS DECIMAL(28,2)) AS total_tax_amount,
         CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_amount
  FROM gold_fact_order_items, latest
  WHERE transaction_date BETWEEN CAST(m - INTERVAL 30 DAY AS DATE) AND m
  GROUP BY ALL)
SELECT * FROM early e
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.date_id IS NOT DISTINCT FROM e.date_id
                                          AND f.currency IS NOT DISTINCT FROM e.currency)
UNION ALL SELECT * FROM fresh
