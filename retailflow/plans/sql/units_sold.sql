-- Units over all lines and lines with no quantity.
SELECT CAST(sum(quantity) AS BIGINT) AS units_sold,
       count(*) FILTER (WHERE quantity IS NULL) AS null_quantity_lines
FROM gold_fact_order_items
