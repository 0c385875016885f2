SELECT hour, today, yesterday,
       CASE WHEN yesterday <> 0 THEN (today - yesterday) / yesterday * 100.0 END AS change_pct
FROM (
    SELECT h.hour,
           (SELECT count(*) FROM first_launches f WHERE f.log_date = DATE '2025-11-11' AND f.log_hour <= h.hour) AS today,
           (SELECT count(*) FROM first_launches f WHERE f.log_date = DATE '2025-11-10' AND f.log_hour <= h.hour) AS yesterday
    FROM (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)) h
)
