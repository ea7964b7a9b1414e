-- Orders with lines but no shipment.
SELECT transaction_id, min(transaction_date) AS order_date, count(*) AS line_count
FROM gold_fact_order_items i
WHERE transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gold_fact_order_shipments s WHERE s.transaction_id = i.transaction_id)
GROUP BY transaction_id
