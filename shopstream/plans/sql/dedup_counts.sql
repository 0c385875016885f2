SELECT log_date, count(*) AS launches, count(DISTINCT mid) AS kept, count(*) - count(DISTINCT mid) AS dropped
FROM startups GROUP BY log_date
