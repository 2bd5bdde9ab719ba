SELECT path, line_no, v[1] AS app, v[2] AS store_category, v[3] AS rating, v[4] AS reviews, v[5] AS size, v[6] AS installs, v[7] AS type, v[8] AS price, v[9] AS content_rating, v[10] AS genres, v[11] AS last_updated, v[12] AS current_ver, v[13] AS android_ver FROM (
WITH judged AS (
  SELECT l.path, l.line_no, coalesce(h.header_valid, false) AS header_valid,
         regexp_replace(l.line, '\r$', '') AS body
  FROM listing_lines l
  LEFT JOIN (SELECT path, bool_or(regexp_replace(line, '^\x{FEFF}', '') =
               'App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver') AS header_valid
             FROM listing_lines WHERE line_no = 1 GROUP BY path) h USING (path)
), accepted AS (
  SELECT path, line_no,
         regexp_extract_all(body, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM judged
  WHERE line_no > 1 AND header_valid AND body <> ''
    AND body <> 'App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver'
    AND regexp_full_match(body, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*)){12}')
)
SELECT path, line_no,
       list_transform(f, lambda x: CASE WHEN x = '' THEN NULL
                                   WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"')
                                   ELSE x END) AS v
FROM accepted
) parsed
