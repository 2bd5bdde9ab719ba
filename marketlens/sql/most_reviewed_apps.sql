SELECT app, CAST(sum(reviews) AS BIGINT) AS total_reviews FROM apps
GROUP BY app ORDER BY total_reviews DESC NULLS LAST, app ASC NULLS LAST LIMIT 10
