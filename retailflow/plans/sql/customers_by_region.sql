-- Distinct customers per region, ranked.
SELECT region, customers,
       CAST(row_number() OVER (ORDER BY customers DESC, region ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT region, count(DISTINCT customer_id) AS customers FROM gold_dim_customers_rows
      GROUP BY region) r
