WITH marked AS (
    SELECT *, CASE WHEN is_startup OR lag(received_ts) OVER w IS NULL
                     OR received_ts > lag(received_ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM logs WINDOW w AS (PARTITION BY mid ORDER BY received_ts, seq)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY mid ORDER BY received_ts, seq) AS session FROM marked
)
SELECT first(seq ORDER BY received_ts, seq) AS first_seq,
       mid,
       first(is_startup ORDER BY received_ts, seq) AS launched,
       first(uid ORDER BY received_ts, seq) FILTER (WHERE uid IS NOT NULL) AS uid,
       first(log_date ORDER BY received_ts, seq) AS log_date,
       min(received_ts) AS start_ts,
       max(received_ts) AS end_ts,
       (epoch_us(max(received_ts)) - epoch_us(min(received_ts))) // 1000 AS duration_ms,
       count(*) FILTER (WHERE NOT is_startup) AS events,
       count(DISTINCT pgid) FILTER (WHERE NOT is_startup) AS pages,
       count(*) FILTER (WHERE NOT is_startup AND evid = 'clickItem') AS item_clicks
FROM numbered
GROUP BY mid, session
