SELECT app, rating, reviews, size_kb, installs, type, price, content_rating, category,
       CAST(year(updated_on) AS INTEGER) AS year, version, is_free, updated_on
FROM (
  SELECT app,
         CASE WHEN regexp_full_match(rating, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE)
              WHEN regexp_replace(rating, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(reviews, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(reviews, '^\s+|\s+$', '', 'g') AS BIGINT) END AS reviews,
         CASE WHEN regexp_full_match(size, '([0-9]+\.?[0-9]*|\.[0-9]+)M')
              THEN TRY_CAST(TRY_CAST(left(size, length(size) - 1) AS DECIMAL(28,12)) * CAST(1024 AS DECIMAL(4,0)) AS DECIMAL(18,3))
              WHEN regexp_full_match(size, '([0-9]+\.?[0-9]*|\.[0-9]+)k')
              THEN TRY_CAST(TRY_CAST(left(size, length(size) - 1) AS DECIMAL(28,12)) AS DECIMAL(18,3)) END AS size_kb,
         CASE WHEN regexp_full_match(regexp_replace(installs, '[,+]', '', 'g'), '-?[0-9]+')
              THEN TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) END AS installs,
         type,
         CASE WHEN regexp_full_match(replace(price, '$', ''), '([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(replace(price, '$', '') AS DECIMAL(12,2)) END AS price,
         CASE WHEN content_rating = 'Everyone' THEN 'Everyone 10+' ELSE content_rating END AS content_rating,
         genres AS category,
         CASE WHEN regexp_full_match(last_updated, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}')
              THEN CAST(TRY_STRPTIME(last_updated, '%B %d, %Y') AS DATE)
              WHEN regexp_full_match(last_updated, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
              THEN CAST(TRY_STRPTIME(last_updated, '%b %d, %Y') AS DATE) END AS updated_on,
         current_ver AS version,
         type <> 'Paid' AS is_free
  FROM (
    SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app,
           regexp_replace(rating, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rating,
           regexp_replace(reviews, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS reviews,
           regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS size,
           regexp_replace(installs, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS installs,
           regexp_replace(type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS type,
           regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price,
           regexp_replace(content_rating, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_rating,
           regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres,
           regexp_replace(last_updated, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS last_updated,
           regexp_replace(current_ver, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS current_ver
    FROM app_listings
    WHERE app IS NOT NULL AND store_category IS NOT NULL AND rating IS NOT NULL AND reviews IS NOT NULL
      AND size IS NOT NULL AND installs IS NOT NULL AND type IS NOT NULL AND price IS NOT NULL
      AND content_rating IS NOT NULL AND genres IS NOT NULL AND last_updated IS NOT NULL
      AND current_ver IS NOT NULL AND android_ver IS NOT NULL
  ) t
  WHERE rating NOT IN (SELECT value FROM junk_values WHERE column_name = 'rating')
    AND reviews NOT IN (SELECT value FROM junk_values WHERE column_name = 'reviews')
    AND size NOT IN (SELECT value FROM junk_values WHERE column_name = 'size')
    AND installs NOT IN (SELECT value FROM junk_values WHERE column_name = 'installs')
    AND type NOT IN (SELECT value FROM junk_values WHERE column_name = 'type')
    AND price NOT IN (SELECT value FROM junk_values WHERE column_name = 'price')
    AND content_rating NOT IN (SELECT value FROM junk_values WHERE column_name = 'content_rating')
) parsed
WHERE size_kb IS NOT NULL AND installs IS NOT NULL AND price IS NOT NULL AND updated_on IS NOT NULL
