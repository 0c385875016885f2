SELECT o.province_id, p.province_name, o.orders, o.amount
FROM (SELECT province_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount FROM orders GROUP BY 1) o
LEFT JOIN provinces p ON p.province_id = TRY_CAST(o.province_id AS BIGINT)
