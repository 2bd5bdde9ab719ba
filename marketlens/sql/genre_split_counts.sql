SELECT genre, count(*) AS app_count, CAST(sum(installs) AS BIGINT) AS total_installs
FROM (
  SELECT DISTINCT rid, genre, installs FROM (
    SELECT row_number() OVER () AS rid, installs, unnest(string_split(category, ';')) AS genre
    FROM apps WHERE category IS NOT NULL
  ) t WHERE genre <> ''
) g
GROUP BY genre
