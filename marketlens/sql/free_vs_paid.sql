SELECT type, count(*) AS app_count FROM apps
GROUP BY type ORDER BY app_count DESC, type ASC NULLS LAST LIMIT 20
