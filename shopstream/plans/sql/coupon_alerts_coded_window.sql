-- Alerts over 30-second windows sliding by 5 seconds.
WITH
windowed AS (
    SELECT e.*, g.wstart FROM events e, unnest(generate_series(e.ts // 5000 - 6 + 1, e.ts // 5000)) AS g(wstart)
),
windows AS (
    SELECT mid, wstart, wstart * 5000 + 30000 AS end_ms,
           coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS uids,
           coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
           coalesce(list(evid ORDER BY received_ts, seq) FILTER (WHERE evid IS NOT NULL), []) AS events,
           bool_or(coalesce(evid = 'clickItem', false)) AS clicked
    FROM windowed GROUP BY mid, wstart
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mid, end_ms // 60000 ORDER BY end_ms DESC) AS rn
    FROM windows WHERE len(uids) >= 3 AND NOT clicked
)
SELECT mid || '_' || CAST(end_ms // 60000 AS VARCHAR) AS id, mid, uids, item_ids, events, CAST(end_ms AS BIGINT) AS ts
FROM ranked WHERE rn = 1
