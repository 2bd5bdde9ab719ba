SELECT package, count(*) AS upserts,
       count(*) FILTER (WHERE has_prev AND prev_ver IS DISTINCT FROM current_ver) AS version_changes,
       timezone('UTC', min(captured_at)) AS first_seen, timezone('UTC', max(captured_at)) AS last_seen
FROM (
  SELECT package, captured_at, current_ver,
         lag(current_ver) OVER w AS prev_ver,
         row_number() OVER w > 1 AS has_prev
  FROM (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL AND op = 'upsert') e
  WINDOW w AS (PARTITION BY package ORDER BY captured_at, event_id)
) t
GROUP BY package
