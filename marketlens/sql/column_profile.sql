WITH pairs AS (
  SELECT 'app' AS column_name, app AS value FROM app_listings
  UNION ALL SELECT 'store_category', store_category FROM app_listings
  UNION ALL SELECT 'rating', rating FROM app_listings
  UNION ALL SELECT 'reviews', reviews FROM app_listings
  UNION ALL SELECT 'size', size FROM app_listings
  UNION ALL SELECT 'installs', installs FROM app_listings
  UNION ALL SELECT 'type', type FROM app_listings
  UNION ALL SELECT 'price', price FROM app_listings
  UNION ALL SELECT 'content_rating', content_rating FROM app_listings
  UNION ALL SELECT 'genres', genres FROM app_listings
  UNION ALL SELECT 'last_updated', last_updated FROM app_listings
  UNION ALL SELECT 'current_ver', current_ver FROM app_listings
  UNION ALL SELECT 'android_ver', android_ver FROM app_listings
)
SELECT p.column_name,
       count(*) AS row_count,
       count(*) - count(p.value) AS null_count,
       count(DISTINCT p.value) AS distinct_count,
       count(j.value) AS junk_count,
       CAST(min(length(p.value)) AS INTEGER) AS min_length,
       CAST(max(length(p.value)) AS INTEGER) AS max_length
FROM pairs p
LEFT JOIN (SELECT DISTINCT column_name, value FROM junk_values WHERE NOT strict_only) j
  ON p.column_name = j.column_name AND p.value = j.value
GROUP BY p.column_name
