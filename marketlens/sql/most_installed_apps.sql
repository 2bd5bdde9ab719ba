SELECT app, CAST(sum(installs) AS BIGINT) AS total_installs FROM apps
GROUP BY app ORDER BY total_installs DESC, app ASC NULLS LAST LIMIT 10
