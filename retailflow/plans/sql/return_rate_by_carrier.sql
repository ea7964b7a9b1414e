-- Share of orders shipped by each carrier that were returned.
SELECT carrier, count(*) AS orders, count(r.transaction_id) AS returned_orders,
       CAST(count(r.transaction_id) AS DOUBLE) / count(*) AS return_rate
FROM (SELECT DISTINCT carrier, transaction_id FROM gold_fact_order_shipments
      WHERE transaction_id IS NOT NULL) s
LEFT JOIN (SELECT DISTINCT transaction_id FROM gold_fact_order_returns) r USING (transaction_id)
GROUP BY carrier
