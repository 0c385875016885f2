SELECT seq, row_index, id, province_id, consignee, order_comment, consignee_tel, order_status, payment_way,
       user_id, img_url, total_amount, expire_time, delivery_address, create_time, operate_time, tracking_no,
       parent_order_id, out_trade_no, trade_body, arrival_ts
FROM parsed_orders
