WITH sums AS (
  SELECT category, app, sum(installs) AS total FROM apps WHERE installs > 0 GROUP BY category, app
), ranked AS (
  SELECT category, total, sum(total) OVER (PARTITION BY category) AS whole,
         sum(total) OVER (PARTITION BY category ORDER BY total DESC, app NULLS LAST ROWS UNBOUNDED PRECEDING) AS reached
  FROM sums
)
SELECT category, count(*) AS apps, CAST(max(total) AS DOUBLE) / CAST(any_value(whole) AS DOUBLE) AS top_share,
       sum(pow(CAST(total AS DOUBLE) / CAST(whole AS DOUBLE), 2)) AS concentration,
       CAST(count_if(100 * (reached - total) < 80 * whole) AS BIGINT) AS apps_for_80_percent
FROM ranked GROUP BY category
