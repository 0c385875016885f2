SELECT seq, row_index,
       CASE WHEN table_name = 'order_info' AND event_type = 'INSERT' THEN 'order'
            WHEN table_name = 'order_detail' AND event_type = 'INSERT' THEN 'order_detail'
            WHEN table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'user' END AS topic,
       CAST(to_json(m) AS VARCHAR) AS message, arrival_ts
FROM row_changes WHERE topic IS NOT NULL
