-- Status periods: runs of changes that leave an order in one status.
WITH
changes AS (
    SELECT e.seq, g.i, e.exec_ts, e.event_type = 'DELETE' AS deleted,
           map_from_entries(list_transform(CASE WHEN e.event_type = 'DELETE' THEN g.r."before" ELSE g.r."after" END,
                                           lambda x: {'key': x.name, 'value': x.value})) AS m
    FROM entry_rows e, unnest(e.rows) WITH ORDINALITY AS g(r, i)
    WHERE e.entry_type = 'ROWDATA' AND e.database = 'shop_db' AND e.table_name = 'order_info'
          AND e.event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
states AS (
    SELECT m['id'] AS order_id, exec_ts, seq, i, deleted,
           CASE WHEN deleted THEN 'deleted' ELSE 'status ' || coalesce(m['order_status'], 'null') END AS state,
           CASE WHEN NOT deleted THEN m['order_status'] END AS order_status
    FROM changes WHERE m['id'] IS NOT NULL
),
turns AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY exec_ts, seq, i)
),
ended AS (SELECT *, lead(exec_ts) OVER (PARTITION BY order_id ORDER BY exec_ts, seq, i) AS valid_to FROM turns)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY exec_ts, seq, i) AS INTEGER) AS period,
       order_status, exec_ts AS valid_from, valid_to
FROM ended WHERE NOT deleted
