-- Latest transaction date and the start of the 30-day refresh window.
SELECT max(transaction_date) AS max_transaction_date,
       CAST(max(transaction_date) - INTERVAL 30 DAY AS DATE) AS window_start
FROM gold_fact_order_items
