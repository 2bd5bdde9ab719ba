SELECT category, CAST(sum(installs) AS BIGINT) AS total_installs FROM apps
GROUP BY category ORDER BY total_installs DESC, category ASC NULLS LAST LIMIT 20
