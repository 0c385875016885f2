-- The last change of each order, unless it is a delete.
WITH
changes AS (
    SELECT e.seq, g.i, e.exec_ts, e.event_type = 'DELETE' AS deleted,
           map_from_entries(list_transform(CASE WHEN e.event_type = 'DELETE' THEN g.r."before" ELSE g.r."after" END,
                                           lambda x: {'key': x.name, 'value': x.value})) AS m
    FROM entry_rows e, unnest(e.rows) WITH ORDINALITY AS g(r, i)
    WHERE e.entry_type = 'ROWDATA' AND e.database = 'shop_db' AND e.table_name = 'order_info'
          AND e.event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY m['id'] ORDER BY exec_ts DESC, seq DESC, i DESC) AS rn
    FROM changes WHERE m['id'] IS NOT NULL
)
SELECT m['id'] AS id, m['province_id'] AS province_id, m['consignee'] AS consignee, m['order_comment'] AS order_comment,
       left(m['consignee_tel'], 4) || '*******' AS consignee_tel, m['order_status'] AS order_status,
       m['payment_way'] AS payment_way, m['user_id'] AS user_id, m['img_url'] AS img_url,
       CASE WHEN regexp_full_match(m['total_amount'], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(m['total_amount'] AS DECIMAL(18,2)) END AS total_amount,
       m['expire_time'] AS expire_time, m['delivery_address'] AS delivery_address,
       timezone('UTC', try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S')) AS create_time,
       m['operate_time'] AS operate_time, m['tracking_no'] AS tracking_no, m['parent_order_id'] AS parent_order_id,
       m['out_trade_no'] AS out_trade_no, m['trade_body'] AS trade_body, exec_ts AS changed_ts
FROM ranked WHERE rn = 1 AND NOT deleted
