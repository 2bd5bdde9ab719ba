WITH fields AS (
  SELECT [CASE WHEN rating BETWEEN 1 AND 5 THEN rating END, reviews, size_kb, installs, price, year]::DOUBLE[] AS v FROM apps
),
names AS (SELECT ['rating', 'reviews', 'size_kb', 'installs', 'price', 'year'] AS name),
pairs AS (SELECT a, b FROM range(1, 7) x(a) JOIN range(1, 7) y(b) ON a < b),
both_known AS (SELECT a, b, v[a] AS x, v[b] AS y FROM fields, pairs WHERE v[a] IS NOT NULL AND v[b] IS NOT NULL),
ranked AS (
  SELECT a, b, x, y,
         rank() OVER (PARTITION BY a, b ORDER BY x) + (count(*) OVER (PARTITION BY a, b, x) - 1) / 2 AS rank_x,
         rank() OVER (PARTITION BY a, b ORDER BY y) + (count(*) OVER (PARTITION BY a, b, y) - 1) / 2 AS rank_y
  FROM both_known
)
SELECT name[p.a] AS column_a, name[p.b] AS column_b, count(x) AS rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS correlation
FROM pairs p CROSS JOIN names LEFT JOIN ranked r ON r.a = p.a AND r.b = p.b
GROUP BY p.a, p.b, name
