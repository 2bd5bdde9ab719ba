SELECT category, app, total_installs FROM (
  SELECT category, app, total_installs,
         dense_rank() OVER (PARTITION BY category ORDER BY total_installs DESC) AS r
  FROM (SELECT category, app, CAST(sum(installs) AS BIGINT) AS total_installs FROM apps GROUP BY category, app) t
) ranked WHERE r = 1
