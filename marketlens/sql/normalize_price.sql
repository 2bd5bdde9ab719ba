SELECT price,
       CASE WHEN regexp_full_match(replace(price, '$', ''), '([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(replace(price, '$', '') AS DECIMAL(12,2)) END AS price_value
FROM app_listings
