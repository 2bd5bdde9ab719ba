SELECT * FROM (
  SELECT app_listings.*,
    CASE
      WHEN rating IS NULL THEN 'null:rating'
      WHEN rating IN (SELECT value FROM junk_values WHERE column_name = 'rating' AND NOT strict_only) THEN 'junk:rating'
      WHEN reviews IS NULL THEN 'null:reviews'
      WHEN reviews IN (SELECT value FROM junk_values WHERE column_name = 'reviews' AND NOT strict_only) THEN 'junk:reviews'
      WHEN size IS NULL THEN 'null:size'
      WHEN size IN (SELECT value FROM junk_values WHERE column_name = 'size' AND NOT strict_only) THEN 'junk:size'
      WHEN installs IS NULL THEN 'null:installs'
      WHEN installs IN (SELECT value FROM junk_values WHERE column_name = 'installs' AND NOT strict_only) THEN 'junk:installs'
      WHEN type IS NULL THEN 'null:type'
      WHEN type IN (SELECT value FROM junk_values WHERE column_name = 'type' AND NOT strict_only) THEN 'junk:type'
      WHEN price IS NULL THEN 'null:price'
      WHEN price IN (SELECT value FROM junk_values WHERE column_name = 'price' AND NOT strict_only) THEN 'junk:price'
      WHEN content_rating IS NULL THEN 'null:content_rating'
      WHEN content_rating IN (SELECT value FROM junk_values WHERE column_name = 'content_rating' AND NOT strict_only) THEN 'junk:content_rating'
      WHEN (CASE WHEN regexp_full_match(size, '([0-9]+\.?[0-9]*|\.[0-9]+)M')
                 THEN TRY_CAST(TRY_CAST(left(size, length(size) - 1) AS DECIMAL(28,12)) * CAST(1024 AS DECIMAL(4,0)) AS DECIMAL(18,3))
                 WHEN regexp_full_match(size, '([0-9]+\.?[0-9]*|\.[0-9]+)k')
                 THEN TRY_CAST(TRY_CAST(left(size, length(size) - 1) AS DECIMAL(28,12)) AS DECIMAL(18,3)) END) IS NULL
        THEN 'unreadable:size'
      WHEN NOT regexp_full_match(regexp_replace(installs, '[,+]', '', 'g'), '-?[0-9]+')
           OR TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) IS NULL THEN 'unreadable:installs'
      WHEN NOT regexp_full_match(replace(price, '$', ''), '([0-9]+\.?[0-9]*|\.[0-9]+)')
           OR TRY_CAST(replace(price, '$', '') AS DECIMAL(12,2)) IS NULL THEN 'unreadable:price'
      WHEN last_updated IS NULL OR NOT regexp_full_match(split_part(last_updated, ',', 2), '\s*[+-]?[0-9]+\s*')
           OR TRY_CAST(regexp_replace(split_part(last_updated, ',', 2), '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL
        THEN 'unreadable:last_updated'
    END AS reason
  FROM app_listings
) t WHERE reason IS NOT NULL
