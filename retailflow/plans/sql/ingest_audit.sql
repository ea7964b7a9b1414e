-- Rows contributed by each landing file of the order-line feed.
SELECT source_file, count(*) AS row_count FROM order_items GROUP BY source_file
