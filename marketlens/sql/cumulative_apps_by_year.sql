SELECT year, app_count, CAST(sum(app_count) OVER (ORDER BY year) AS BIGINT) AS cumulative_count
FROM (SELECT year, count(*) AS app_count FROM apps GROUP BY year) t ORDER BY year
