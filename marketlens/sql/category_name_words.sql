WITH entries AS (
  SELECT DISTINCT category, lower(regexp_replace(nfc_normalize(app), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name_key
  FROM apps WHERE app IS NOT NULL
), words AS (
  SELECT DISTINCT category, name_key, unnest(regexp_extract_all(name_key, '[\p{L}\p{M}\p{Nd}]+')) AS word FROM entries
), counts AS (SELECT category, word, count(*) AS entries FROM words GROUP BY category, word)
SELECT c.category, c.word, c.entries,
       (c.entries / s.size) / (sum(c.entries) OVER (PARTITION BY c.word) / (SELECT count(*) FROM entries)) AS lift
FROM counts c JOIN (SELECT category, count(*) AS size FROM entries GROUP BY category) s ON c.category IS NOT DISTINCT FROM s.category
