SELECT h.hour,
       CAST(coalesce((SELECT sum(total_amount) FROM orders o WHERE o.create_date = DATE '2025-11-11' AND o.create_hour = h.hour), 0) AS DECIMAL(28,2)) AS today,
       CAST(coalesce((SELECT sum(total_amount) FROM orders o WHERE o.create_date = DATE '2025-11-10' AND o.create_hour = h.hour), 0) AS DECIMAL(28,2)) AS yesterday
FROM (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)) h
