-- Active customers of each first-month cohort in each later month.
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS month
  FROM gold_fact_order_items WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
first AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id),
sizes AS (SELECT strftime(first_month, '%Y-%m') AS cohort_month, count(*) AS cohort_size
          FROM first GROUP BY 1)
SELECT strftime(f.first_month, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', f.first_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size
FROM active a JOIN first f USING (customer_id)
JOIN sizes s ON s.cohort_month = strftime(f.first_month, '%Y-%m')
GROUP BY 1, 2, s.cohort_size
