SELECT genres AS category, count(*) AS packages,
       CAST(sum(CASE WHEN regexp_full_match(regexp_replace(installs, '[,+]', '', 'g'), '-?[0-9]+')
                     THEN TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) END) AS BIGINT) AS total_installs
FROM (
  SELECT *, row_number() OVER (PARTITION BY package ORDER BY captured_at DESC, event_id DESC) AS r
  FROM (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL) e
) t WHERE r = 1 AND op = 'upsert'
GROUP BY genres
