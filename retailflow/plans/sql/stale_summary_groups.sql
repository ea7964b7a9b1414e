-- Groups where the refreshed summary differs from a full rebuild.
WITH full_build AS (
  SELECT date_id, unit_price_currency AS currency,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(gross_amount) AS DECIMAL(28,2)) AS total_gross_amount,
         CAST(sum(discount_amount) AS DECIMAL(28,2)) AS total_discount_amount,
         CAST(sum(tax_amount) AS DECIMAL(28,2)) AS total_tax_amount,
         CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_amount
  FROM gold_fact_order_items GROUP BY ALL)
SELECT coalesce(r.date_id, f.date_id) AS date_id,
       CASE WHEN r.k IS NOT NULL THEN r.currency ELSE f.currency END AS currency,
       r.k IS NOT NULL AS in_refreshed, f.k IS NOT NULL AS in_full,
       r.total_amount AS refreshed_amount, f.total_amount AS full_amount
FROM (SELECT *, true AS k FROM refreshed_summary) r
FULL OUTER JOIN (SELECT *, true AS k FROM full_build) f
  ON r.date_id IS NOT DISTINCT FROM f.date_id AND r.currency IS NOT DISTINCT FROM f.currency
WHERE r.k IS NULL OR f.k IS NULL
   OR r.total_quantity IS DISTINCT FROM f.total_quantity
   OR r.total_gross_amount IS DISTINCT FROM f.total_gross_amount
   OR r.total_discount_amount IS DISTINCT FROM f.total_discount_amount
   OR r.total_tax_amount IS DISTINCT FROM f.total_tax_amount
   OR r.total_amount IS DISTINCT FROM f.total_amount
