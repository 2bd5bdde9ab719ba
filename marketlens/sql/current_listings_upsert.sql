SELECT package, event_id, timezone('UTC', captured_at) AS captured_at, app, store_category, rating, reviews, size,
       installs, type, price, content_rating, genres, last_updated, current_ver, android_ver
FROM (
  SELECT *, row_number() OVER (PARTITION BY package ORDER BY captured_at DESC, event_id DESC) AS r
  FROM (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL) e
) t WHERE r = 1 AND op = 'upsert'
