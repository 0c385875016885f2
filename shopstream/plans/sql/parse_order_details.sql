SELECT seq, row_index, id, order_id, sku_id, sku_name, img_url, order_price, sku_num, arrival_ts FROM parsed_details
