SELECT year, count(*) AS app_count FROM apps GROUP BY year ORDER BY year DESC
