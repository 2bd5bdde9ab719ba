SELECT type,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       CAST(sum(price) AS DECIMAL(22,2)) AS total_price,
       count(*) AS app_count,
       max(price) AS max_price, min(price) AS min_price,
       stddev_samp(CAST(price AS DOUBLE)) AS stddev_price
FROM apps WHERE type = 'Paid' GROUP BY type
