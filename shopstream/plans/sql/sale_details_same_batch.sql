SELECT d.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id, d.sku_id,
       d.order_price AS sku_price, d.sku_name, o.create_date AS dt
FROM orders o JOIN details d ON d.order_id = o.id
     AND epoch_us(d.arrival_ts) // 5000000 = epoch_us(o.arrival_ts) // 5000000
