-- Shared definitions for checking change queries in DuckDB: parsed orders, order lines and users.
WITH
entry_rows AS (
    SELECT DISTINCT ON (seq) * FROM change_entries ORDER BY seq
),
row_changes AS (
    SELECT e.seq, e.table_name, e.event_type, e.arrival_ts, CAST(g.i - 1 AS INTEGER) AS row_index,
           g.r."after" AS after_img,
           map_from_entries(list_transform(g.r."after", lambda x: {'key': x.name, 'value': x.value})) AS m
    FROM entry_rows e, unnest(e.rows) WITH ORDINALITY AS g(r, i)
    WHERE e.entry_type = 'ROWDATA' AND e.database = 'shop_db'
),
order_msgs AS (
    SELECT *,
           CASE WHEN NOT coalesce(regexp_full_match(m['total_amount'], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
                     OR TRY_CAST(m['total_amount'] AS DECIMAL(18,2)) IS NULL THEN 'total_amount'
                WHEN NOT coalesce(regexp_full_match(m['create_time'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
                     OR try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'create_time'
           END AS bad_column
    FROM row_changes WHERE table_name = 'order_info' AND event_type = 'INSERT'
),
parsed_orders AS (
    SELECT seq, row_index,
           m['id'] AS id, m['province_id'] AS province_id, m['consignee'] AS consignee,
           m['order_comment'] AS order_comment, m['consignee_tel'] AS consignee_tel,
           m['order_status'] AS order_status, m['payment_way'] AS payment_way, m['user_id'] AS user_id,
           m['img_url'] AS img_url, CAST(m['total_amount'] AS DECIMAL(18,2)) AS total_amount,
           m['expire_time'] AS expire_time, m['delivery_address'] AS delivery_address,
           timezone('UTC', strptime(m['create_time'], '%Y-%m-%d %H:%M:%S')) AS create_time,
           m['operate_time'] AS operate_time, m['tracking_no'] AS tracking_no,
           m['parent_order_id'] AS parent_order_id, m['out_trade_no'] AS out_trade_no,
           m['trade_body'] AS trade_body, arrival_ts,
           CAST(substr(m['create_time'], 1, 10) AS DATE) AS create_date,
           substr(m['create_time'], 12, 2) AS create_hour
    FROM order_msgs WHERE bad_column IS NULL
),
orders AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) AS rn FROM parsed_orders
    ) WHERE rn = 1
),
buyers AS (
    SELECT user_id, arg_min(id, (create_time, id)) AS first_order_id, min(create_time) AS first_create_time,
           count(*) AS orders
    FROM orders WHERE user_id IS NOT NULL GROUP BY user_id
),
flagged_orders AS (
    SELECT o.*, CASE WHEN o.id = b.first_order_id THEN 1 ELSE 0 END AS order_flag
    FROM orders o LEFT JOIN buyers b ON o.user_id = b.user_id
),
detail_msgs AS (
    SELECT *,
           CASE WHEN NOT coalesce(regexp_full_match(m['order_price'], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
                     OR TRY_CAST(m['order_price'] AS DECIMAL(18,2)) IS NULL THEN 'order_price'
                WHEN NOT coalesce(regexp_full_match(m['sku_num'], '[+-]?[0-9]+'), false)
                     OR TRY_CAST(m['sku_num'] AS INTEGER) IS NULL THEN 'sku_num'
           END AS bad_column
    FROM row_changes WHERE table_name = 'order_detail' AND event_type = 'INSERT'
),
parsed_details AS (
    SELECT seq, row_index, m['id'] AS id, m['order_id'] AS order_id, m['sku_id'] AS sku_id,
           m['sku_name'] AS sku_name, m['img_url'] AS img_url,
           CAST(m['order_price'] AS DECIMAL(18,2)) AS order_price, CAST(m['sku_num'] AS INTEGER) AS sku_num,
           arrival_ts
    FROM detail_msgs WHERE bad_column IS NULL
),
details AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) AS rn FROM parsed_details
    ) WHERE rn = 1
),
user_versions AS (
    SELECT seq, row_index, m['id'] AS id, m['login_name'] AS login_name, m['user_level'] AS user_level,
           CASE WHEN regexp_full_match(m['birthday'], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(m['birthday'] AS DATE) END AS birthday,
           m['gender'] AS gender, arrival_ts
    FROM row_changes WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')
),
latest_users AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) AS rn
        FROM user_versions WHERE id IS NOT NULL
    ) WHERE rn = 1
)
