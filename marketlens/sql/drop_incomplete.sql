SELECT * FROM app_listings
WHERE app IS NOT NULL AND store_category IS NOT NULL AND rating IS NOT NULL AND reviews IS NOT NULL
  AND size IS NOT NULL AND installs IS NOT NULL AND type IS NOT NULL AND price IS NOT NULL
  AND content_rating IS NOT NULL AND genres IS NOT NULL AND last_updated IS NOT NULL
  AND current_ver IS NOT NULL AND android_ver IS NOT NULL
