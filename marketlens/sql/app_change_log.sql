WITH events AS (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL),
linked AS (
  SELECT e.package, e.event_id, e.captured_at, e.op,
         coalesce(lag(e.op) OVER by_time, 'delete') AS before,
         map_from_entries([
           ('app', app), ('store_category', store_category), ('rating', rating), ('reviews', reviews), ('size', size),
           ('installs', installs), ('type', type), ('price', price), ('content_rating', content_rating),
           ('genres', genres), ('last_updated', last_updated), ('current_ver', current_ver), ('android_ver', android_ver)
         ]) AS fields,
         lag(fields) OVER by_time AS earlier
  FROM events e
  WINDOW by_time AS (PARTITION BY package ORDER BY captured_at, event_id)
)
SELECT package, event_id, captured_at AS changed_at, CASE op WHEN 'upsert' THEN 'listed' ELSE 'removed' END AS change,
       NULL AS old_value, NULL AS new_value
FROM linked WHERE op <> before
UNION ALL
SELECT package, event_id, captured_at, field, earlier[field], fields[field]
FROM (SELECT *, unnest(map_keys(fields)) AS field FROM linked WHERE op = 'upsert' AND before = 'upsert')
WHERE earlier[field] IS DISTINCT FROM fields[field]
