WITH kept AS (
  SELECT genres AS category, android_ver,
         regexp_extract_all(android_ver, '[0-9.]+') AS ends
  FROM app_listings
  WHERE regexp_full_match(android_ver, '[0-9]{1,4}(\.[0-9]{1,4}){0,2}( and up| - [0-9]{1,4}(\.[0-9]{1,4}){0,2})')
    AND NOT EXISTS (
      SELECT 1 FROM junk_values j
      WHERE NOT strict_only AND (column_name, value) IN (
        ('rating', rating), ('reviews', reviews), ('size', size), ('installs', installs), ('type', type), ('price', price),
        ('content_rating', content_rating)))
    AND rating IS NOT NULL AND reviews IS NOT NULL AND type IS NOT NULL AND content_rating IS NOT NULL
    AND TRY_CAST(regexp_extract(size, '^([0-9]+\.?[0-9]*|\.[0-9]+)[Mk]$', 1) AS DECIMAL(28,12)) IS NOT NULL
    AND regexp_full_match(regexp_replace(installs, '[,+]', '', 'g'), '-?[0-9]+')
    AND TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) IS NOT NULL
    AND regexp_full_match(replace(price, '$', ''), '([0-9]+\.?[0-9]*|\.[0-9]+)')
    AND TRY_CAST(replace(price, '$', '') AS DECIMAL(12,2)) IS NOT NULL
    AND regexp_full_match(split_part(last_updated, ',', 2), '\s*[+-]?[0-9]+\s*')
    AND TRY_CAST(regexp_replace(split_part(last_updated, ',', 2), '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL
),
ranges AS (
  SELECT category, [[coalesce(TRY_CAST(split_part(e, '.', k) AS INTEGER), 0) FOR k IN [1, 2, 3]] FOR e IN ends] AS v
  FROM kept
),
versions AS (SELECT DISTINCT unnest(v) AS version FROM ranges),
sizes AS (SELECT category, count(*) AS rows FROM ranges GROUP BY category)
SELECT r.category, array_to_string(version, '.') AS version, count(*) AS listings, count(*) / any_value(s.rows) AS share
FROM ranges r
JOIN versions ON version >= list_min(v) AND (len(v) = 1 OR version <= list_max(v))
JOIN sizes s ON s.category IS NOT DISTINCT FROM r.category
GROUP BY r.category, version
