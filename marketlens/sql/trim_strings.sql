SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app,
       regexp_replace(store_category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS store_category,
       regexp_replace(rating, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rating,
       regexp_replace(reviews, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS reviews,
       regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS size,
       regexp_replace(installs, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS installs,
       regexp_replace(type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS type,
       regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price,
       regexp_replace(content_rating, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_rating,
       regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres,
       regexp_replace(last_updated, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS last_updated,
       regexp_replace(current_ver, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS current_ver,
       regexp_replace(android_ver, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS android_ver
FROM app_listings
