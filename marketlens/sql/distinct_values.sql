SELECT DISTINCT column_name, value FROM (
  SELECT 'rating' AS column_name, rating AS value FROM app_listings
  UNION ALL SELECT 'reviews', reviews FROM app_listings
  UNION ALL SELECT 'size', size FROM app_listings
  UNION ALL SELECT 'installs', installs FROM app_listings
  UNION ALL SELECT 'type', type FROM app_listings
  UNION ALL SELECT 'price', price FROM app_listings
  UNION ALL SELECT 'content_rating', content_rating FROM app_listings
) pairs
