SELECT year, category, total_installs FROM (
  SELECT year, category, total_installs,
         dense_rank() OVER (PARTITION BY year ORDER BY total_installs DESC) AS r
  FROM (SELECT year, category, CAST(sum(installs) AS BIGINT) AS total_installs FROM apps GROUP BY year, category) t
) ranked WHERE r = 1 ORDER BY year ASC, category ASC NULLS LAST
