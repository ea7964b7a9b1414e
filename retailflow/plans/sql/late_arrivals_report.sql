-- Lines landing more than a day after their order date, per landing date.
SELECT landed_date, count(*) AS late_rows, CAST(max(lateness) AS INTEGER) AS max_lateness_days,
       count(*) FILTER (WHERE lateness > 30) AS over_30_rows
FROM (SELECT CAST(file_time AS DATE) AS landed_date,
             date_diff('day', CAST(try_strptime(dt, '%Y-%m-%d') AS DATE), CAST(file_time AS DATE)) AS lateness
      FROM order_items
      WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) l
WHERE lateness > 1
GROUP BY landed_date
