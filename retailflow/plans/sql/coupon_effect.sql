-- Orders with and without a coupon per currency.
SELECT currency, has_coupon, count(*) AS orders, avg(CAST(value AS DOUBLE)) AS avg_order_value,
       CAST(sum(discount) AS DECIMAL(28,2)) AS total_discount
FROM (SELECT transaction_id, unit_price_currency AS currency, max(coupon_flag) AS has_coupon,
             sum(net_amount) AS value, sum(discount_amount) AS discount
      FROM gold_fact_order_items WHERE transaction_id IS NOT NULL GROUP BY ALL) o
GROUP BY currency, has_coupon
