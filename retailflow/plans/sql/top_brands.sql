-- Ten best-selling brands per currency.
SELECT currency, CAST(rank AS INTEGER) AS rank, brand_name, sales
FROM (
  SELECT currency, brand_name, sales,
         row_number() OVER (PARTITION BY currency ORDER BY sales DESC, brand_name ASC) AS rank
  FROM (
    SELECT i.unit_price_currency AS currency, coalesce(p.brand_name, 'Not Available') AS brand_name,
           CAST(sum(i.net_amount) AS DECIMAL(28,2)) AS sales
    FROM gold_fact_order_items i
    LEFT JOIN (SELECT product_id, min(brand_name) AS brand_name FROM gold_dim_products_rows
               WHERE product_id IS NOT NULL GROUP BY product_id) p ON i.product_id = p.product_id
    GROUP BY ALL
  ) s
  WHERE sales IS NOT NULL
) r
WHERE rank <= 10
