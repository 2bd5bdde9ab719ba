SELECT name_key, count(DISTINCT app) AS spellings, count(*) AS row_count
FROM (SELECT app, lower(regexp_replace(nfc_normalize(app), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name_key
      FROM app_listings WHERE app IS NOT NULL) t
GROUP BY name_key HAVING count(DISTINCT app) >= 2
