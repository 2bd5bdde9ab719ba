SELECT app,
       CASE WHEN regexp_full_match(size, '([0-9]+\.?[0-9]*|\.[0-9]+)M')
            THEN TRY_CAST(TRY_CAST(left(size, length(size) - 1) AS DECIMAL(28,12)) * CAST(1024 AS DECIMAL(4,0)) AS DECIMAL(18,3))
            WHEN regexp_full_match(size, '([0-9]+\.?[0-9]*|\.[0-9]+)k')
            THEN TRY_CAST(TRY_CAST(left(size, length(size) - 1) AS DECIMAL(28,12)) AS DECIMAL(18,3)) END AS size_kb,
       CASE WHEN regexp_full_match(regexp_replace(installs, '[,+]', '', 'g'), '-?[0-9]+')
            THEN TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) END AS install_count,
       CASE WHEN regexp_full_match(replace(price, '$', ''), '([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(replace(price, '$', '') AS DECIMAL(12,2)) END AS price_value,
       CASE WHEN content_rating = 'Everyone' THEN 'Everyone 10+' ELSE content_rating END AS merged_rating,
       CASE WHEN regexp_full_match(split_part(last_updated, ',', 2), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(split_part(last_updated, ',', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year
FROM app_listings
