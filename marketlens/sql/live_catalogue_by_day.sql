WITH events AS (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL),
days AS (SELECT DISTINCT CAST(timezone('UTC', captured_at) AS DATE) AS day FROM events),
states AS (
  SELECT d.day, e.op, e.genres, e.installs,
         row_number() OVER (PARTITION BY d.day, e.package ORDER BY e.captured_at DESC, e.event_id DESC) AS r
  FROM days d JOIN events e ON CAST(timezone('UTC', e.captured_at) AS DATE) <= d.day
)
SELECT day, genres AS category, count(*) AS live_packages,
       CAST(sum(CASE WHEN regexp_full_match(regexp_replace(installs, '[,+]', '', 'g'), '-?[0-9]+')
            THEN TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) END) AS BIGINT) AS total_installs
FROM states WHERE r = 1 AND op = 'upsert' GROUP BY day, genres
