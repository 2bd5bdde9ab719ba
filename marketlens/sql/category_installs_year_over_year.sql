WITH totals AS (SELECT category, year, CAST(sum(installs) AS BIGINT) AS total_installs FROM apps GROUP BY category, year)
SELECT t.category, t.year, t.total_installs, p.total_installs AS prev_year_installs,
       t.total_installs - p.total_installs AS change
FROM totals t LEFT JOIN totals p
  ON t.category IS NOT DISTINCT FROM p.category AND p.year = t.year - 1
