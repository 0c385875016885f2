-- Orders of accounts with an earlier coupon-farming alert.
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
alerts AS (
    SELECT mid || '_' || (end_ms // 60000) AS id, mid, end_ms, unnest(uids) AS uid FROM ranked WHERE rn = 1
)
SELECT o.id, o.user_id, o.create_time, o.total_amount, count(*) AS alerts, count(DISTINCT a.mid) AS devices,
       first(a.id ORDER BY a.end_ms DESC, a.id) AS last_alert_id,
       (epoch_ms(o.create_time) - max(a.end_ms)) // 1000 AS seconds_since
FROM orders o JOIN alerts a ON a.uid = o.user_id AND a.end_ms <= epoch_ms(o.create_time)
GROUP BY o.id, o.user_id, o.create_time, o.total_amount
