-- Orders with two or more shipments and their carriers.
SELECT transaction_id, count(DISTINCT shipment_id) AS shipments,
       coalesce(list_sort(list_distinct(list(carrier) FILTER (WHERE carrier IS NOT NULL))), []) AS carriers,
       count(DISTINCT carrier_group) > 1 AS mixed_groups
FROM gold_fact_order_shipments WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(DISTINCT shipment_id) >= 2
