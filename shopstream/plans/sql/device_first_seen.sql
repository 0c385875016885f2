SELECT mid, log_date AS first_date, ts AS first_ts, seq AS first_seq FROM first_seen
