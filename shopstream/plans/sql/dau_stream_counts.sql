-- Launches per 5 s of arrival, and those of devices that no earlier batch has for the same day.
WITH
arrived AS (
    SELECT s.log_date, s.mid, epoch_us(a.arrival_ts) // 5000000 AS batch
    FROM startups s JOIN (SELECT DISTINCT ON (seq) seq, arrival_ts FROM app_logs ORDER BY seq) a USING (seq)
),
marked AS (SELECT *, batch = min(batch) OVER (PARTITION BY log_date, mid) AS is_new FROM arrived)
SELECT make_timestamptz(batch * 5000000) AS batch_start, count(*) AS received,
       count(*) FILTER (WHERE is_new) AS unseen,
       count(DISTINCT (log_date, mid)) FILTER (WHERE is_new) AS added
FROM marked GROUP BY batch
