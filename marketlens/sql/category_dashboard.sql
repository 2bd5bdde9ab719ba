WITH stats AS (
  SELECT category, count(*) AS app_count, CAST(sum(installs) AS BIGINT) AS total_installs,
         CAST(sum(reviews) AS BIGINT) AS total_reviews,
         CAST(sum(size_kb) AS DOUBLE) / count(size_kb) AS avg_size_kb,
         min(size_kb) AS min_size_kb, max(size_kb) AS max_size_kb
  FROM apps GROUP BY category
), leaders AS (
  SELECT category, app AS top_app, total AS top_app_installs FROM (
    SELECT category, app, total,
           row_number() OVER (PARTITION BY category ORDER BY total DESC, app ASC NULLS LAST) AS r
    FROM (SELECT category, app, CAST(sum(installs) AS BIGINT) AS total FROM apps GROUP BY category, app) t
  ) ranked WHERE r = 1
)
SELECT s.*, l.top_app, l.top_app_installs
FROM stats s LEFT JOIN leaders l ON s.category IS NOT DISTINCT FROM l.category
