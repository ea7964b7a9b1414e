-- Country and state pairs whose customers got no region.
SELECT country, state, count(DISTINCT customer_id) AS customers, count(*) AS rows
FROM gold_dim_customers_rows WHERE region = 'other' GROUP BY country, state
