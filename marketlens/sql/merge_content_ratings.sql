SELECT content_rating,
       CASE WHEN content_rating = 'Everyone' THEN 'Everyone 10+' ELSE content_rating END AS merged_rating
FROM app_listings
