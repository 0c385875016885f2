SELECT mid, uid, appid, area, os, ch, vs, log_type, log_date, log_hour, ts FROM first_launches
