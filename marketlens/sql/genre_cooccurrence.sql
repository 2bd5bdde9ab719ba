WITH parts AS (
  SELECT DISTINCT rid, genre, installs FROM (
    SELECT row_number() OVER () AS rid, installs, unnest(string_split(category, ';')) AS genre
    FROM apps WHERE category IS NOT NULL
  ) t WHERE genre <> ''
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS rows, CAST(sum(a.installs) AS BIGINT) AS total_installs
FROM parts a JOIN parts b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY a.genre, b.genre
