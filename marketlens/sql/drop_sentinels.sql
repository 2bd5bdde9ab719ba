SELECT * FROM app_listings
WHERE rating IS NOT NULL AND rating NOT IN (SELECT value FROM junk_values WHERE column_name = 'rating' AND NOT strict_only)
  AND reviews IS NOT NULL AND reviews NOT IN (SELECT value FROM junk_values WHERE column_name = 'reviews' AND NOT strict_only)
  AND size IS NOT NULL AND size NOT IN (SELECT value FROM junk_values WHERE column_name = 'size' AND NOT strict_only)
  AND installs IS NOT NULL AND installs NOT IN (SELECT value FROM junk_values WHERE column_name = 'installs' AND NOT strict_only)
  AND type IS NOT NULL AND type NOT IN (SELECT value FROM junk_values WHERE column_name = 'type' AND NOT strict_only)
  AND price IS NOT NULL AND price NOT IN (SELECT value FROM junk_values WHERE column_name = 'price' AND NOT strict_only)
  AND content_rating IS NOT NULL AND content_rating NOT IN (SELECT value FROM junk_values WHERE column_name = 'content_rating' AND NOT strict_only)
