SELECT CAST(sum(price) AS DOUBLE) / nullif(count(*), 0) AS avg_price,
       CAST(sum(price) AS DECIMAL(22,2)) AS total_price,
       count(*) AS app_count,
       max(price) AS max_price, min(price) AS min_price,
       CAST(sum(price) AS DOUBLE) / nullif(count(*), 0) AS mean_price,
       stddev_pop(CAST(price AS DOUBLE)) AS stddev_price
FROM apps WHERE type = 'Paid'
