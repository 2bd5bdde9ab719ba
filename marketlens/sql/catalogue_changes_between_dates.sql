WITH events AS (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL),
before AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY package ORDER BY captured_at DESC, event_id DESC) AS r
                 FROM events WHERE captured_at < TIMESTAMPTZ '2018-04-01 00:00:00+00') e
  WHERE r = 1 AND op = 'upsert'),
later AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY package ORDER BY captured_at DESC, event_id DESC) AS r
                 FROM events WHERE captured_at < TIMESTAMPTZ '2018-10-01 00:00:00+00') e
  WHERE r = 1 AND op = 'upsert'),
compared AS (
  SELECT coalesce(f.package, t.package) AS package, f.event_id AS from_event_id, t.event_id AS to_event_id,
         list_filter([
           CASE WHEN f.app IS DISTINCT FROM t.app THEN 'app' END,
           CASE WHEN f.store_category IS DISTINCT FROM t.store_category THEN 'store_category' END,
           CASE WHEN f.rating IS DISTINCT FROM t.rating THEN 'rating' END,
           CASE WHEN f.reviews IS DISTINCT FROM t.reviews THEN 'reviews' END,
           CASE WHEN f.size IS DISTINCT FROM t.size THEN 'size' END,
           CASE WHEN f.installs IS DISTINCT FROM t.installs THEN 'installs' END,
           CASE WHEN f.type IS DISTINCT FROM t.type THEN 'type' END,
           CASE WHEN f.price IS DISTINCT FROM t.price THEN 'price' END,
           CASE WHEN f.content_rating IS DISTINCT FROM t.content_rating THEN 'content_rating' END,
           CASE WHEN f.genres IS DISTINCT FROM t.genres THEN 'genres' END,
           CASE WHEN f.last_updated IS DISTINCT FROM t.last_updated THEN 'last_updated' END,
           CASE WHEN f.current_ver IS DISTINCT FROM t.current_ver THEN 'current_ver' END,
           CASE WHEN f.android_ver IS DISTINCT FROM t.android_ver THEN 'android_ver' END], lambda x: x IS NOT NULL) AS fields
  FROM before f FULL JOIN later t ON f.package = t.package
)
SELECT package,
       CASE WHEN from_event_id IS NULL THEN 'added' WHEN to_event_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN from_event_id IS NULL OR to_event_id IS NULL THEN [] ELSE fields END AS changed_fields,
       from_event_id, to_event_id
FROM compared WHERE from_event_id IS NULL OR to_event_id IS NULL OR len(fields) > 0
