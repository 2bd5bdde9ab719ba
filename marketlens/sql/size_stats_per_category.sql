SELECT category,
       CAST(sum(size_kb) AS DOUBLE) / count(size_kb) AS avg_size_kb,
       min(size_kb) AS min_size_kb, max(size_kb) AS max_size_kb
FROM apps GROUP BY category
ORDER BY avg_size_kb DESC NULLS LAST, category ASC NULLS LAST LIMIT 10
