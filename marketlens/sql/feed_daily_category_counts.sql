SELECT CAST(timezone('UTC', captured_at) AS DATE) AS day, genres AS category,
       count(*) AS events, count(DISTINCT package) AS packages
FROM (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL) e
WHERE op = 'upsert'
GROUP BY ALL
