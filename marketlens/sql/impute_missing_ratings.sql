WITH rated AS (
  SELECT app, genres AS category,
         CASE WHEN regexp_full_match(rating, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
  FROM app_listings
), flagged AS (
  SELECT app, category, v, coalesce(v >= 1 AND v <= 5, false) AS valid FROM rated
), means AS (
  SELECT category, avg(CASE WHEN valid THEN v END) AS m FROM flagged GROUP BY category
)
SELECT f.app, f.category,
       CASE WHEN f.valid THEN f.v ELSE coalesce(m.m, (SELECT avg(v) FROM flagged WHERE valid)) END AS rating,
       NOT f.valid AS imputed
FROM flagged f LEFT JOIN means m ON f.category IS NOT DISTINCT FROM m.category
