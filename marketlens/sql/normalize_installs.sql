SELECT installs,
       CASE WHEN regexp_full_match(regexp_replace(installs, '[,+]', '', 'g'), '-?[0-9]+')
            THEN TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) END AS install_count
FROM app_listings
