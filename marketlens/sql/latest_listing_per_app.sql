SELECT DISTINCT s.* FROM strict_apps s
JOIN (SELECT app, max(updated_on) AS d FROM strict_apps GROUP BY app) l
  ON s.app = l.app AND s.updated_on = l.d
