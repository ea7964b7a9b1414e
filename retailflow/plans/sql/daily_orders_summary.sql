-- Daily totals per order date key and currency.
SELECT date_id, unit_price_currency AS currency,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(gross_amount) AS DECIMAL(28,2)) AS total_gross_amount,
       CAST(sum(discount_amount) AS DECIMAL(28,2)) AS total_discount_amount,
       CAST(sum(tax_amount) AS DECIMAL(28,2)) AS total_tax_amount,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_amount
FROM gold_fact_order_items
GROUP BY date_id, unit_price_currency
