SELECT user_id, first_order_id, first_create_time, orders FROM buyers
