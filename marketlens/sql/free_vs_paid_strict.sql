SELECT is_free, count(*) AS app_count FROM strict_apps GROUP BY is_free ORDER BY is_free
