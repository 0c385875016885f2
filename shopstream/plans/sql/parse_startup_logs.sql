SELECT seq, mid, uid, appid, area, os, ch, vs, log_type, ts, log_date, log_hour FROM startups
