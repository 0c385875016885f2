-- Devices by date of first launch, and how many of them launch on each later day.
WITH days AS (SELECT DISTINCT mid, log_date FROM startups),
firsts AS (SELECT mid, min(log_date) AS first_date FROM days GROUP BY mid),
cohorts AS (SELECT first_date, count(*) AS new_devices FROM firsts GROUP BY first_date),
grid AS (
    SELECT first_date, new_devices, CAST(n AS INTEGER) AS day_number
    FROM cohorts, unnest(generate_series(0, (SELECT max(log_date) FROM days) - first_date)) AS t(n)
),
active AS (
    SELECT first_date, log_date - first_date AS day_number, count(*) AS devices
    FROM days JOIN firsts USING (mid) GROUP BY ALL
)
SELECT g.first_date, g.day_number, g.new_devices, coalesce(a.devices, 0) AS active_devices,
       coalesce(a.devices, 0) / g.new_devices AS retention
FROM grid g LEFT JOIN active a ON a.first_date = g.first_date AND a.day_number = g.day_number
