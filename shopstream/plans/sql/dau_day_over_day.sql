SELECT a.log_date, a.dau, b.dau AS prev_dau,
       CASE WHEN b.dau <> 0 THEN (a.dau - b.dau) / b.dau * 100.0 END AS change_pct
FROM (SELECT log_date, count(DISTINCT mid) AS dau FROM startups GROUP BY 1) a
LEFT JOIN (SELECT log_date, count(DISTINCT mid) AS dau FROM startups GROUP BY 1) b ON b.log_date = a.log_date - 1
