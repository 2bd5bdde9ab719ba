SELECT app,
       CASE WHEN repaired THEN NULL ELSE store_category END AS store_category,
       CASE WHEN repaired THEN store_category ELSE rating END AS rating,
       CASE WHEN repaired THEN rating ELSE reviews END AS reviews,
       CASE WHEN repaired THEN reviews ELSE size END AS size,
       CASE WHEN repaired THEN size ELSE installs END AS installs,
       CASE WHEN repaired THEN installs ELSE type END AS type,
       CASE WHEN repaired THEN type ELSE price END AS price,
       CASE WHEN repaired THEN price ELSE content_rating END AS content_rating,
       CASE WHEN repaired THEN content_rating ELSE genres END AS genres,
       CASE WHEN repaired THEN genres ELSE last_updated END AS last_updated,
       CASE WHEN repaired THEN last_updated ELSE current_ver END AS current_ver,
       CASE WHEN repaired THEN current_ver ELSE android_ver END AS android_ver,
       repaired
FROM (
  SELECT *, android_ver IS NULL AND coalesce(
           CASE WHEN regexp_full_match(genres, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}')
                THEN TRY_STRPTIME(genres, '%B %d, %Y')
                WHEN regexp_full_match(genres, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
                THEN TRY_STRPTIME(genres, '%b %d, %Y') END IS NOT NULL, false) AS repaired
  FROM app_listings
) marked
