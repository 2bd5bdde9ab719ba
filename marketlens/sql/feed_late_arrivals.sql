SELECT CAST(timezone('UTC', captured_at) AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(captured_at)) / 1e6 > 86400) AS late_events,
       max((epoch_us(ingested_at) - epoch_us(captured_at)) / 1e6) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL) e
GROUP BY ALL
