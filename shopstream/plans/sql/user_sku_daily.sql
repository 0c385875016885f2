SELECT o.create_date AS dt, o.user_id, d.sku_id, CAST(sum(d.sku_num) AS BIGINT) AS sku_num,
       count(DISTINCT o.id) AS order_count, CAST(sum(d.order_price * d.sku_num) AS DECIMAL(28,2)) AS order_amount
FROM orders o JOIN details d ON d.order_id = o.id
GROUP BY 1, 2, 3
