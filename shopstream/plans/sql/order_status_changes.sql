-- Order updates that change the status, by commit date.
WITH moves AS (
    SELECT CAST(timezone('UTC', e.exec_ts) AS DATE) AS change_date,
           list_filter(g.r."before", lambda x: x.name = 'order_status')[1].value AS from_status,
           list_filter(g.r."after", lambda x: x.name = 'order_status')[1].value AS to_status,
           list_filter(g.r."after", lambda x: x.name = 'id')[1].value AS id
    FROM entry_rows e, unnest(e.rows) AS g(r)
    WHERE e.entry_type = 'ROWDATA' AND e.database = 'shop_db' AND e.table_name = 'order_info' AND e.event_type = 'UPDATE'
)
SELECT change_date, from_status, to_status, count(*) AS changes, count(DISTINCT id) AS orders
FROM moves WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
