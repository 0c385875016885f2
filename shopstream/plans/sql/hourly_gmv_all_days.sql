SELECT create_date, create_hour, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM orders GROUP BY create_date, create_hour
