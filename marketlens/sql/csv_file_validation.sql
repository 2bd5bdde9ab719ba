WITH judged AS (
  SELECT l.path, l.line_no, h.header_valid,
         regexp_replace(l.line, '\r$', '') AS body
  FROM listing_lines l
  LEFT JOIN (SELECT path, bool_or(regexp_replace(line, '^\x{FEFF}', '') =
               'App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver') AS header_valid
             FROM listing_lines WHERE line_no = 1 GROUP BY path) h USING (path)
), classified AS (
  SELECT path, line_no, coalesce(header_valid, false) AS header_valid,
         CASE WHEN line_no = 1 THEN 'header'
              WHEN NOT coalesce(header_valid, false) THEN 'rejected'
              WHEN body = '' OR body = 'App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver' THEN 'skipped'
              WHEN regexp_full_match(body, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*)){12}') THEN 'accepted'
              ELSE 'rejected' END AS status
  FROM judged
)
SELECT path, bool_or(header_valid) AS header_valid,
       count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND status = 'accepted') AS accepted,
       count(*) FILTER (WHERE line_no > 1 AND status = 'skipped') AS skipped,
       count(*) FILTER (WHERE line_no > 1 AND status = 'rejected') AS rejected
FROM classified GROUP BY path
