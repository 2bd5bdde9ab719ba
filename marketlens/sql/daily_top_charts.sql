WITH events AS (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL),
days AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS day_before
  FROM (SELECT DISTINCT CAST(timezone('UTC', captured_at) AS DATE) AS day FROM events)
),
states AS (
  SELECT d.day, d.day_before, e.op, e.genres AS category, e.package,
         CASE WHEN regexp_full_match(regexp_replace(installs, '[,+]', '', 'g'), '-?[0-9]+')
              THEN TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) END AS installs,
         CASE WHEN regexp_full_match(reviews, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(reviews, '^\s+|\s+$', '', 'g') AS BIGINT) END AS reviews,
         row_number() OVER (PARTITION BY d.day, e.package ORDER BY e.captured_at DESC, e.event_id DESC) AS r
  FROM days d JOIN events e ON CAST(timezone('UTC', e.captured_at) AS DATE) <= d.day
),
charts AS (
  SELECT *, row_number() OVER (
           PARTITION BY day, category ORDER BY installs DESC NULLS LAST, reviews DESC NULLS LAST, package) AS rank
  FROM states WHERE r = 1 AND op = 'upsert'
  QUALIFY rank <= 10
)
SELECT c.day, c.category, c.rank, c.package, c.installs, p.rank AS previous_rank
FROM charts c LEFT JOIN charts p
  ON p.day = c.day_before AND p.category IS NOT DISTINCT FROM c.category AND p.package = c.package
