SELECT create_date,
       count(*) FILTER (WHERE order_flag = 1) AS first_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE order_flag = 1), 0) AS DECIMAL(28,2)) AS first_amount,
       count(*) FILTER (WHERE order_flag <> 1) AS repeat_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE order_flag <> 1), 0) AS DECIMAL(28,2)) AS repeat_amount
FROM flagged_orders GROUP BY create_date
