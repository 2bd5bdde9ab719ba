SELECT reviews,
       CASE WHEN regexp_full_match(reviews, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(reviews, '^\s+|\s+$', '', 'g') AS BIGINT) END AS review_count
FROM app_listings
