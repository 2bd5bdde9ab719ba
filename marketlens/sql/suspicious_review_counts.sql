SELECT a.app, a.category, a.installs, a.reviews, q.q3 + 3 * (q.q3 - q.q1) AS review_limit
FROM apps a
JOIN (SELECT installs, quantile_disc(reviews, 0.25) AS q1, quantile_disc(reviews, 0.75) AS q3
      FROM apps WHERE reviews IS NOT NULL GROUP BY installs) q USING (installs)
WHERE a.reviews > q.q3 + 3 * (q.q3 - q.q1)
