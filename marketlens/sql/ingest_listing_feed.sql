SELECT DISTINCT event_id, package, timezone('UTC', captured_at) AS captured_at, timezone('UTC', ingested_at) AS ingested_at,
       op, app, store_category, rating, reviews, size, installs, type, price, content_rating, genres,
       last_updated, current_ver, android_ver
FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL
