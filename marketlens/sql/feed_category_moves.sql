SELECT package, count(*) AS upserts,
       count(*) FILTER (WHERE has_prev AND prev_genres IS DISTINCT FROM genres) AS category_moves,
       arg_max_null(genres, (captured_at, event_id)) AS last_category
FROM (
  SELECT package, captured_at, event_id, genres,
         lag(genres) OVER w AS prev_genres,
         row_number() OVER w > 1 AS has_prev
  FROM (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL AND op = 'upsert') e
  WINDOW w AS (PARTITION BY package ORDER BY captured_at, event_id)
) t
GROUP BY package
