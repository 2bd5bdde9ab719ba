WITH seen AS (
  SELECT package, event_id, captured_at, current_ver AS version,
         CASE WHEN regexp_full_match(rating, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating
  FROM (SELECT DISTINCT * FROM listing_feed)
  WHERE package IS NOT NULL AND captured_at IS NOT NULL AND op = 'upsert' AND current_ver <> 'Varies with device'
),
marked AS (
  SELECT *, lag(version) OVER (PARTITION BY package ORDER BY captured_at, event_id) IS DISTINCT FROM version AS starts FROM seen
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY package ORDER BY captured_at, event_id) AS release FROM marked
),
releases AS (
  SELECT package, release, arg_min(event_id, (captured_at, event_id)) AS first_event_id, min(captured_at) AS released_at,
         any_value(version) AS version, count(*) AS observations, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS rating
  FROM numbered GROUP BY package, release
)
SELECT package, first_event_id, released_at, version, observations, rating,
       lag(rating) OVER (PARTITION BY package ORDER BY release) AS previous_rating
FROM releases
