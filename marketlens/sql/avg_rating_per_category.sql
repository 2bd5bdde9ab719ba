SELECT category, count(*) AS rated_count, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM apps WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY category
