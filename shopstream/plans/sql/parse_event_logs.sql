SELECT seq, mid, uid, appid, area, os, ch, log_type, evid, pgid, npgid, itemid, ts, log_date, log_hour FROM events
