SELECT category, count(*) AS app_count, CAST(sum(price) AS DECIMAL(22,2)) AS total_price,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       min(price) AS min_price, max(price) AS max_price,
       stddev_pop(CAST(price AS DOUBLE)) AS stddev_price
FROM apps WHERE type = 'Paid' GROUP BY category
