SELECT CASE WHEN o.id IS NOT NULL OR o.seq IS NOT NULL THEN o.id ELSE d.order_id END AS order_id,
       d.id AS order_detail_id,
       CASE WHEN o.seq IS NOT NULL AND d.seq IS NOT NULL THEN 'matched'
            WHEN o.seq IS NOT NULL THEN 'order_only' ELSE 'detail_only' END AS match_state,
       o.arrival_ts AS order_arrival_ts, d.arrival_ts AS detail_arrival_ts
FROM orders o FULL OUTER JOIN details d ON d.order_id = o.id
