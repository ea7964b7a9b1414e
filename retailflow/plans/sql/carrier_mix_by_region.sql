-- Shipments per carrier and group within each customer region.
SELECT o.region, s.carrier_group, s.carrier,
       count(DISTINCT (s.transaction_id, s.shipment_id)) AS shipments
FROM gold_fact_order_shipments s
LEFT JOIN (SELECT DISTINCT oc.transaction_id, c.region
           FROM (SELECT DISTINCT transaction_id, customer_id FROM gold_fact_order_items
                 WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL) oc
           LEFT JOIN (SELECT customer_id, min(region) AS region FROM gold_dim_customers_rows
                      GROUP BY customer_id) c ON oc.customer_id = c.customer_id) o
  ON s.transaction_id = o.transaction_id
GROUP BY ALL
