-- Recency, frequency and monetary quintiles per currency.
WITH valid AS (
  SELECT * FROM gold_fact_order_items
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND net_amount IS NOT NULL),
per AS (
  SELECT customer_id, unit_price_currency AS currency,
         CAST(date_diff('day', max(transaction_date), (SELECT max(transaction_date) FROM valid)) AS INTEGER) AS recency_days,
         count(DISTINCT transaction_id) AS frequency,
         CAST(sum(net_amount) AS DECIMAL(28,2)) AS monetary
  FROM valid GROUP BY ALL)
SELECT customer_id, currency, recency_days, frequency, monetary,
       CAST(floor(5 * (row_number() OVER (PARTITION BY currency ORDER BY recency_days DESC, customer_id) - 1)
                  / count(*) OVER (PARTITION BY currency)) + 1 AS INTEGER) AS r_score,
       CAST(floor(5 * (row_number() OVER (PARTITION BY currency ORDER BY frequency, customer_id) - 1)
                  / count(*) OVER (PARTITION BY currency)) + 1 AS INTEGER) AS f_score,
       CAST(floor(5 * (row_number() OVER (PARTITION BY currency ORDER BY monetary, customer_id) - 1)
                  / count(*) OVER (PARTITION BY currency)) + 1 AS INTEGER) AS m_score
FROM per
