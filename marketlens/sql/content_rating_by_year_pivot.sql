SELECT year,
       count(*) FILTER (WHERE content_rating = 'Everyone 10+') AS everyone_10_plus,
       count(*) FILTER (WHERE content_rating = 'Teen') AS teen,
       count(*) FILTER (WHERE content_rating = 'Mature 17+') AS mature_17_plus,
       count(*) FILTER (WHERE content_rating = 'Adults only 18+') AS adults_only_18_plus,
       count(*) FILTER (WHERE content_rating = 'Unrated') AS unrated,
       count(*) FILTER (WHERE content_rating IS NULL OR content_rating NOT IN
                        ('Everyone 10+', 'Teen', 'Mature 17+', 'Adults only 18+', 'Unrated')) AS other
FROM apps GROUP BY year ORDER BY year
