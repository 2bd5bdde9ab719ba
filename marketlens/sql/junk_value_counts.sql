SELECT j.column_name, j.value, j.strict_only,
       (SELECT count(*) FROM app_listings a WHERE CASE j.column_name
            WHEN 'rating' THEN a.rating WHEN 'reviews' THEN a.reviews WHEN 'size' THEN a.size
            WHEN 'installs' THEN a.installs WHEN 'type' THEN a.type WHEN 'price' THEN a.price
            WHEN 'content_rating' THEN a.content_rating WHEN 'app' THEN a.app
            WHEN 'store_category' THEN a.store_category WHEN 'genres' THEN a.genres
            WHEN 'last_updated' THEN a.last_updated WHEN 'current_ver' THEN a.current_ver
            WHEN 'android_ver' THEN a.android_ver END = j.value) AS row_count
FROM junk_values j
