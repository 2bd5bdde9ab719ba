SELECT package, event_id, op, timezone('UTC', captured_at) AS valid_from,
       timezone('UTC', lead(captured_at) OVER (PARTITION BY package ORDER BY captured_at, event_id)) AS valid_to,
       lead(captured_at) OVER (PARTITION BY package ORDER BY captured_at, event_id) IS NULL AND op = 'upsert' AS is_current
FROM (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL) e
