-- Per account: the devices and minutes of its alerts.
WITH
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
alerts AS (SELECT mid, uids, end_ms // 60000 AS minute FROM ranked WHERE rn = 1)
SELECT uid, count(DISTINCT mid) AS devices, list_sort(list(DISTINCT mid)) AS mids, count(*) AS alerts,
       list_sort(list(DISTINCT minute)) AS alert_minutes
FROM alerts, unnest(uids) AS t(uid) GROUP BY uid
