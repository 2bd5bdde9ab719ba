SELECT year, count(*) AS app_count FROM strict_apps GROUP BY year ORDER BY year ASC
