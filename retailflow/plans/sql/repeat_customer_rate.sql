-- Customers with two or more distinct orders over all ordering customers.
SELECT count(*) AS ordering_customers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       CASE WHEN count(*) > 0
            THEN CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) END AS repeat_rate
FROM (SELECT customer_id, count(DISTINCT transaction_id) AS orders
      FROM gold_fact_order_items WHERE customer_id IS NOT NULL GROUP BY customer_id) c
