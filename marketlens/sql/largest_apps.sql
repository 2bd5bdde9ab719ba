SELECT app, max(size_kb) AS max_size_kb FROM apps
GROUP BY app ORDER BY max_size_kb DESC NULLS LAST, app ASC NULLS LAST LIMIT 20
