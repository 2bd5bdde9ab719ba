SELECT DISTINCT event_id, timezone('UTC', ingested_at) AS ingested_at,
       CASE WHEN package IS NULL THEN 'no_package' ELSE 'no_capture_time' END AS reason
FROM listing_feed WHERE package IS NULL OR captured_at IS NULL
