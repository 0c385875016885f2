SELECT log_date, new_devices, prev_new_devices,
       CASE WHEN prev_new_devices <> 0 THEN (new_devices - prev_new_devices) / prev_new_devices * 100.0 END AS change_pct
FROM (
    SELECT d.log_date, coalesce(n.c, 0) AS new_devices,
           CASE WHEN d.log_date > lo THEN coalesce(p.c, 0) END AS prev_new_devices
    FROM (SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS log_date,
                 min(log_date) AS lo FROM startups) d
    LEFT JOIN (SELECT log_date, count(*) AS c FROM first_seen GROUP BY log_date) n ON n.log_date = d.log_date
    LEFT JOIN (SELECT log_date, count(*) AS c FROM first_seen GROUP BY log_date) p ON p.log_date = d.log_date - 1
)
