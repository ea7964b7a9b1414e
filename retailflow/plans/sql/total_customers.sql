-- Distinct customer ids in the customer dimension.
SELECT count(DISTINCT customer_id) AS total_customers FROM gold_dim_customers_rows
