WITH totals AS (SELECT category, CAST(sum(installs) AS BIGINT) AS total_installs FROM apps GROUP BY category)
SELECT category, total_installs,
       CAST(total_installs AS DOUBLE) / nullif(CAST((SELECT sum(installs) FROM apps) AS DOUBLE), 0) AS install_share,
       CAST(rank() OVER (ORDER BY total_installs DESC) AS INTEGER) AS install_rank
FROM totals
