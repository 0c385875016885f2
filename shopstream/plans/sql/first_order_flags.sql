SELECT id, province_id, consignee, order_comment,
       CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END AS consignee_tel,
       order_status, payment_way, user_id, img_url, total_amount, expire_time, delivery_address, create_time,
       operate_time, tracking_no, parent_order_id, out_trade_no, trade_body, create_date, create_hour,
       CAST(order_flag AS INTEGER) AS order_flag
FROM flagged_orders
