SELECT last_updated,
       CASE WHEN regexp_full_match(split_part(last_updated, ',', 2), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(split_part(last_updated, ',', 2), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year
FROM app_listings
