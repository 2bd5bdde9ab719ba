SELECT content_rating, count(*) AS app_count FROM apps
GROUP BY content_rating ORDER BY app_count DESC, content_rating ASC NULLS LAST LIMIT 20
