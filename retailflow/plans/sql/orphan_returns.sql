-- Returns whose order has no line.
SELECT transaction_id, return_date, order_date FROM gold_fact_order_returns r
WHERE r.transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM gold_fact_order_items i WHERE i.transaction_id = r.transaction_id)
