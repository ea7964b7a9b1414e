-- Price range and distinct prices per product and currency.
SELECT product_id, unit_price_currency AS currency, min(unit_price) AS min_price,
       max(unit_price) AS max_price, count(DISTINCT unit_price) AS distinct_prices,
       min(dt) AS first_seen, max(dt) AS last_seen
FROM silver_order_items_first
WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
GROUP BY ALL
