SELECT app, store_category, rating, reviews, size, installs, type, price, content_rating, genres,
       last_updated, current_ver, android_ver, count(*) AS copies
FROM app_listings
GROUP BY ALL HAVING count(*) >= 2
