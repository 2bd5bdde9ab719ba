WITH named AS (
  SELECT lower(regexp_replace(nfc_normalize(app), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name_key, sum(installs) AS installs
  FROM apps WHERE app IS NOT NULL GROUP BY name_key
),
words AS (
  SELECT *, regexp_extract_all(name_key, '[\p{L}\p{M}\p{Nd}]+') AS found, ' ' || array_to_string(found, ' ') || ' ' AS text FROM named
)
SELECT c.name_key, c.installs, o.name_key AS original_key, o.installs AS original_installs
FROM words c JOIN words o ON o.installs > c.installs AND len(o.found) >= 2 AND contains(c.text, o.text)
