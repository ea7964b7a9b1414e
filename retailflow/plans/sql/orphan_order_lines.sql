-- Lines whose product or customer has no dimension row.
SELECT transaction_id, seq_no, product_id, customer_id,
       CASE WHEN np AND nc THEN 'both' WHEN np THEN 'product' ELSE 'customer' END AS missing
FROM (SELECT i.*,
             i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM gold_dim_products_rows p
                                                  WHERE p.product_id = i.product_id) AS np,
             i.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM gold_dim_customers_rows c
                                                   WHERE c.customer_id = i.customer_id) AS nc
      FROM gold_fact_order_items i) x
WHERE np OR nc
