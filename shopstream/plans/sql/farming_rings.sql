-- Rings: all devices and accounts reachable from an alerting device over coupon claims.
WITH RECURSIVE
windowed AS (
    SELECT e.*, g.wstart FROM events e, unnest(generate_series(e.ts // 5000 - 60 + 1, e.ts // 5000)) AS g(wstart)
),
windows AS (
    SELECT mid, wstart, wstart * 5000 + 300000 AS end_ms,
           coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS uids,
           coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
           coalesce(list(evid ORDER BY received_ts, seq) FILTER (WHERE evid IS NOT NULL), []) AS events,
           bool_or(coalesce(evid = 'clickItem', false)) AS clicked
    FROM windowed GROUP BY mid, wstart
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mid, end_ms // 60000 ORDER BY end_ms DESC) AS rn
    FROM windows WHERE len(uids) >= 3 AND NOT clicked
),
alerts AS (SELECT mid FROM ranked WHERE rn = 1),
links AS (SELECT DISTINCT mid, uid FROM events WHERE evid = 'coupon' AND uid IS NOT NULL),
reach AS (
    SELECT DISTINCT mid AS seed, mid FROM alerts
    UNION
    SELECT r.seed, b.mid FROM reach r JOIN links a ON a.mid = r.mid JOIN links b ON b.uid = a.uid
),
names AS (SELECT seed, min(mid) AS ring_id FROM reach GROUP BY seed),
devices AS (SELECT DISTINCT n.ring_id, r.mid FROM reach r JOIN names n USING (seed)),
accounts AS (SELECT DISTINCT d.ring_id, l.uid FROM devices d JOIN links l USING (mid)),
sizes AS (
    SELECT ring_id, (SELECT count(*) FROM devices d WHERE d.ring_id = n.ring_id) AS ring_devices,
           (SELECT count(*) FROM accounts a WHERE a.ring_id = n.ring_id) AS ring_accounts,
           (SELECT count(*) FROM alerts x JOIN devices d USING (mid) WHERE d.ring_id = n.ring_id) AS ring_alerts
    FROM (SELECT DISTINCT ring_id FROM names) n
)
SELECT m.member_type, m.member, m.ring_id, s.ring_devices, s.ring_accounts, s.ring_alerts
FROM (SELECT 'device' AS member_type, mid AS member, ring_id FROM devices
      UNION ALL SELECT 'account', uid, ring_id FROM accounts) m JOIN sizes s USING (ring_id)
