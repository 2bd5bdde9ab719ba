SELECT last_updated,
       CASE WHEN regexp_full_match(last_updated, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}')
            THEN CAST(TRY_STRPTIME(last_updated, '%B %d, %Y') AS DATE)
            WHEN regexp_full_match(last_updated, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
            THEN CAST(TRY_STRPTIME(last_updated, '%b %d, %Y') AS DATE) END AS updated_on
FROM app_listings
