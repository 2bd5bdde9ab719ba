SELECT category, count(*) AS app_count FROM apps
GROUP BY category ORDER BY app_count DESC, category ASC NULLS LAST LIMIT 20
