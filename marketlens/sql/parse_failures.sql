WITH pairs AS (
  SELECT 'rating' AS column_name, rating AS value,
         CASE WHEN regexp_full_match(rating, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE)
              WHEN regexp_replace(rating, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END IS NULL AS failed
  FROM app_listings
  UNION ALL
  SELECT 'reviews', reviews,
         CASE WHEN regexp_full_match(reviews, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(reviews, '^\s+|\s+$', '', 'g') AS BIGINT) END IS NULL
  FROM app_listings
  UNION ALL
  SELECT 'size', size,
         CASE WHEN regexp_full_match(size, '([0-9]+\.?[0-9]*|\.[0-9]+)M')
              THEN TRY_CAST(TRY_CAST(left(size, length(size) - 1) AS DECIMAL(28,12)) * CAST(1024 AS DECIMAL(4,0)) AS DECIMAL(18,3))
              WHEN regexp_full_match(size, '([0-9]+\.?[0-9]*|\.[0-9]+)k')
              THEN TRY_CAST(TRY_CAST(left(size, length(size) - 1) AS DECIMAL(28,12)) AS DECIMAL(18,3)) END IS NULL
  FROM app_listings
  UNION ALL
  SELECT 'installs', installs,
         CASE WHEN regexp_full_match(regexp_replace(installs, '[,+]', '', 'g'), '-?[0-9]+')
              THEN TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) END IS NULL
  FROM app_listings
  UNION ALL
  SELECT 'price', price,
         CASE WHEN regexp_full_match(replace(price, '$', ''), '([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(replace(price, '$', '') AS DECIMAL(12,2)) END IS NULL
  FROM app_listings
  UNION ALL
  SELECT 'last_updated', last_updated,
         CASE WHEN regexp_full_match(split_part(last_updated, ',', 2), '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(split_part(last_updated, ',', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END IS NULL
  FROM app_listings
)
SELECT column_name, value, count(*) AS row_count
FROM pairs
WHERE value IS NOT NULL AND failed
  AND NOT EXISTS (SELECT 1 FROM junk_values j WHERE NOT j.strict_only AND j.column_name = pairs.column_name AND j.value = pairs.value)
GROUP BY column_name, value
