SELECT category, app, total_installs FROM (
  SELECT category, app, total_installs,
         row_number() OVER (PARTITION BY category ORDER BY total_installs DESC, app ASC NULLS LAST) AS r
  FROM (SELECT category, app, CAST(sum(installs) AS BIGINT) AS total_installs FROM apps GROUP BY category, app) t
) ranked WHERE r = 1
ORDER BY total_installs DESC, category ASC NULLS LAST LIMIT 20
