-- Per device and 30-second window sliding by 5 seconds.
SELECT mid, CAST(wstart * 5000 AS BIGINT) AS window_start,
       count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS coupon_accounts,
       count(DISTINCT itemid) FILTER (WHERE evid = 'coupon') AS coupon_items,
       count(*) AS events,
       bool_or(coalesce(evid = 'clickItem', false)) AS clicked
FROM events e, unnest(generate_series(e.ts // 5000 - 6 + 1, e.ts // 5000)) AS g(wstart)
GROUP BY mid, wstart
