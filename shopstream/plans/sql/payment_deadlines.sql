WITH changes AS (
    SELECT e.event_type, e.exec_ts,
           map_from_entries(list_transform(CASE WHEN e.event_type = 'DELETE' THEN g.r."before" ELSE g.r."after" END,
                                           lambda x: {'key': x.name, 'value': x.value})) AS m
    FROM entry_rows e, unnest(e.rows) AS g(r)
    WHERE e.entry_type = 'ROWDATA' AND e.database = 'shop_db' AND e.table_name = 'order_info'
      AND e.event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
facts AS (
    SELECT m['id'] AS id,
           min(exec_ts) FILTER (event_type <> 'DELETE' AND m['order_status'] IN ('20', '30')) AS paid_ts,
           min(exec_ts) FILTER (event_type = 'DELETE' OR m['order_status'] = '90') AS closed_ts
    FROM changes GROUP BY m['id']
),
due AS (
    SELECT o.id, o.user_id, o.create_time,
           CASE WHEN regexp_full_match(o.expire_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(o.expire_time, '%Y-%m-%d %H:%M:%S')) END AS expire_time,
           o.total_amount, f.paid_ts, f.closed_ts
    FROM orders o JOIN facts f ON f.id = o.id
)
SELECT id, user_id, create_time, expire_time, total_amount, paid_ts,
       CASE WHEN paid_ts <= expire_time THEN 'paid'
            WHEN paid_ts IS NOT NULL THEN 'paid_late'
            WHEN closed_ts <= expire_time THEN 'cancelled'
            WHEN expire_time < (SELECT max(exec_ts) FROM change_entries) THEN 'expired'
            ELSE 'open' END AS outcome
FROM due WHERE expire_time IS NOT NULL
