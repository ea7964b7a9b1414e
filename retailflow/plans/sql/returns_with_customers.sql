-- Each return with the distinct customers on its order and their region.
SELECT r.transaction_id, oc.customer_id, c.region, r.return_days, r.is_late_return
FROM gold_fact_order_returns r
LEFT JOIN (SELECT DISTINCT transaction_id, customer_id FROM gold_fact_order_items
           WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL) oc
  ON r.transaction_id = oc.transaction_id
LEFT JOIN (SELECT customer_id, min(region) AS region FROM gold_dim_customers_rows
           GROUP BY customer_id) c ON oc.customer_id = c.customer_id
