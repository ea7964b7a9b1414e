-- Share of orders containing each brand that were returned.
SELECT brand_name, count(*) AS orders, count(r.transaction_id) AS returned_orders,
       CAST(count(r.transaction_id) AS DOUBLE) / count(*) AS return_rate
FROM (SELECT DISTINCT coalesce(p.brand_name, 'Not Available') AS brand_name, i.transaction_id
      FROM gold_fact_order_items i
      LEFT JOIN (SELECT product_id, min(brand_name) AS brand_name FROM gold_dim_products_rows
                 WHERE product_id IS NOT NULL GROUP BY product_id) p ON i.product_id = p.product_id
      WHERE i.transaction_id IS NOT NULL) o
LEFT JOIN (SELECT DISTINCT transaction_id FROM gold_fact_order_returns) r USING (transaction_id)
GROUP BY brand_name
