-- Product pairs in at least 20 baskets, with support and confidence.
WITH b AS (SELECT DISTINCT transaction_id, product_id FROM gold_fact_order_items
           WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS support,
       count(*) / max(na.n) AS confidence_a_to_b, count(*) / max(nb.n) AS confidence_b_to_a
FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id
JOIN n na ON na.product_id = x.product_id JOIN n nb ON nb.product_id = y.product_id
GROUP BY 1, 2 HAVING count(*) >= 20
