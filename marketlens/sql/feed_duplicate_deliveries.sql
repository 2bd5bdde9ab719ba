SELECT day, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS events, count(*) FILTER (WHERE n > 1) AS redelivered_events
FROM (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, event_id, count(*) AS n FROM listing_feed GROUP BY ALL) t
GROUP BY day
