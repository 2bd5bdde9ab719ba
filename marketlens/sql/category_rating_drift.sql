WITH means AS (
  SELECT category, year, count(*) AS rated_count, avg(rating) AS avg_rating
  FROM apps WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY category, year
)
SELECT m.category, m.year, m.rated_count, m.avg_rating, p.avg_rating AS prev_avg_rating,
       m.avg_rating - p.avg_rating AS change
FROM means m LEFT JOIN means p ON m.category IS NOT DISTINCT FROM p.category AND p.year = m.year - 1
