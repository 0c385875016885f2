SELECT log_date, log_hour, count(*) AS devices FROM first_launches GROUP BY log_date, log_hour
