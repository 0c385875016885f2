SELECT log_date, log_hour, count(*) AS launches, count(DISTINCT mid) AS active_devices
FROM startups GROUP BY log_date, log_hour
