-- Five products with most units per category.
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, units
FROM (
  SELECT category_name, product_id, units,
         row_number() OVER (PARTITION BY category_name ORDER BY units DESC NULLS LAST, product_id) AS rank
  FROM (
    SELECT coalesce(p.category_name, 'Not Available') AS category_name, i.product_id,
           CAST(sum(i.quantity) AS BIGINT) AS units
    FROM gold_fact_order_items i
    LEFT JOIN (SELECT product_id, min(category_name) AS category_name FROM gold_dim_products_rows
               WHERE product_id IS NOT NULL GROUP BY product_id) p ON i.product_id = p.product_id
    WHERE i.product_id IS NOT NULL
    GROUP BY ALL
  ) u
) r
WHERE rank <= 5
