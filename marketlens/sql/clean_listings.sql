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
       CASE WHEN regexp_full_match(split_part(last_updated, ',', 2), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(split_part(last_updated, ',', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year,
       current_ver AS version
FROM (
  SELECT * FROM app_listings
  WHERE rating IS NOT NULL AND rating NOT IN (SELECT value FROM junk_values WHERE column_name = 'rating' AND NOT strict_only)
    AND reviews IS NOT NULL AND reviews NOT IN (SELECT value FROM junk_values WHERE column_name = 'reviews' AND NOT strict_only)
    AND size IS NOT NULL AND size NOT IN (SELECT value FROM junk_values WHERE column_name = 'size' AND NOT strict_only)
    AND installs IS NOT NULL AND installs NOT IN (SELECT value FROM junk_values WHERE column_name = 'installs' AND NOT strict_only)
    AND type IS NOT NULL AND type NOT IN (SELECT value FROM junk_values WHERE column_name = 'type' AND NOT strict_only)
    AND price IS NOT NULL AND price NOT IN (SELECT value FROM junk_values WHERE column_name = 'price' AND NOT strict_only)
    AND content_rating IS NOT NULL AND content_rating NOT IN (SELECT value FROM junk_values WHERE column_name = 'content_rating' AND NOT strict_only)
) kept
WHERE (CASE WHEN regexp_full_match(size, '([0-9]+\.?[0-9]*|\.[0-9]+)M')
            THEN TRY_CAST(TRY_CAST(left(size, length(size) - 1) AS DECIMAL(28,12)) * CAST(1024 AS DECIMAL(4,0)) AS DECIMAL(18,3))
            WHEN regexp_full_match(size, '([0-9]+\.?[0-9]*|\.[0-9]+)k')
            THEN TRY_CAST(TRY_CAST(left(size, length(size) - 1) AS DECIMAL(28,12)) AS DECIMAL(18,3)) END) IS NOT NULL
  AND (CASE WHEN regexp_full_match(regexp_replace(installs, '[,+]', '', 'g'), '-?[0-9]+')
            THEN TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) END) IS NOT NULL
  AND (CASE WHEN regexp_full_match(replace(price, '$', ''), '([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(replace(price, '$', '') AS DECIMAL(12,2)) END) IS NOT NULL
  AND (CASE WHEN regexp_full_match(split_part(last_updated, ',', 2), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(split_part(last_updated, ',', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NOT NULL
