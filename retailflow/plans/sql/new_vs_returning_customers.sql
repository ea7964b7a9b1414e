-- Per month, first-time customers and customers who ordered before.
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS month
  FROM gold_fact_order_items WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
first AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id)
SELECT strftime(a.month, '%Y-%m') AS month,
       count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
       count(*) FILTER (WHERE a.month > f.first_month) AS returning_customers
FROM active a JOIN first f USING (customer_id)
GROUP BY 1
