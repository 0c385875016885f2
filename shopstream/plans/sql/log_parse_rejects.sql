SELECT seq, value, received_ts, reason FROM log_checks WHERE reason IS NOT NULL
