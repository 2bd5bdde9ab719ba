WITH events AS (SELECT DISTINCT * FROM listing_feed WHERE package IS NOT NULL AND captured_at IS NOT NULL),
entered AS (
  SELECT package, captured_at, event_id, genres AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY package ORDER BY captured_at, event_id) AS r FROM events WHERE op = 'upsert') u
  WHERE r = 1
), ages AS (
  SELECT f.package, f.category, count(d.event_id) > 0 AS is_removed,
         (epoch_us(coalesce(min(d.captured_at), (SELECT max(captured_at) FROM events))) - epoch_us(any_value(f.captured_at)))
           // 86400000000 AS age_days
  FROM entered f
  LEFT JOIN events d ON d.package = f.package AND d.op = 'delete' AND (d.captured_at, d.event_id) > (f.captured_at, f.event_id)
  GROUP BY f.package, f.category
), risks AS (
  SELECT a.category, a.age_days,
         (SELECT count(*) FROM ages b WHERE b.category IS NOT DISTINCT FROM a.category AND b.age_days >= a.age_days) AS at_risk,
         count_if(a.is_removed) AS removed
  FROM ages a GROUP BY a.category, a.age_days HAVING count_if(a.is_removed) > 0
)
SELECT category, CAST(age_days AS INTEGER) AS age_days, at_risk, CAST(removed AS BIGINT) AS removed,
       (SELECT product(1 - s.removed / s.at_risk) FROM risks s
        WHERE s.category IS NOT DISTINCT FROM r.category AND s.age_days <= r.age_days) AS survival
FROM risks r
