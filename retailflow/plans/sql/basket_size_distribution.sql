-- Orders by number of lines, with mean units per order.
SELECT lines_per_order, count(*) AS orders, avg(CAST(units AS DOUBLE)) AS avg_units
FROM (SELECT transaction_id, count(*) AS lines_per_order, sum(quantity) AS units
      FROM gold_fact_order_items WHERE transaction_id IS NOT NULL GROUP BY transaction_id) o
GROUP BY lines_per_order
