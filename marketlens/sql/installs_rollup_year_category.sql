SELECT CASE grouping(year, category) WHEN 0 THEN 'year_category' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, category, count(*) AS app_count, CAST(sum(installs) AS BIGINT) AS total_installs
FROM apps GROUP BY ROLLUP (year, category)
