SELECT a.log_date, a.launches, b.launches AS prev_launches,
       CASE WHEN b.launches <> 0 THEN (a.launches - b.launches) / b.launches * 100.0 END AS change_pct
FROM (SELECT log_date, count(*) AS launches FROM startups GROUP BY 1) a
LEFT JOIN (SELECT log_date, count(*) AS launches FROM startups GROUP BY 1) b ON b.log_date = a.log_date - 1
