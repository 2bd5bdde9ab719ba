SELECT app, count(*) AS listings, CAST(sum(installs) AS BIGINT) AS total_installs,
       CAST(sum(reviews) AS BIGINT) AS total_reviews, max(size_kb) AS max_size_kb,
       count(DISTINCT category) AS categories,
       min(year) AS first_year, max(year) AS last_year
FROM apps GROUP BY app
