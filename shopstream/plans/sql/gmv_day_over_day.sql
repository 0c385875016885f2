SELECT a.create_date, a.orders, a.amount, b.amount AS prev_amount,
       CASE WHEN b.amount <> 0 THEN CAST(a.amount - b.amount AS DOUBLE) / CAST(b.amount AS DOUBLE) * 100.0 END AS change_pct
FROM (SELECT create_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount FROM orders GROUP BY 1) a
LEFT JOIN (SELECT create_date, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount FROM orders GROUP BY 1) b
  ON b.create_date = a.create_date - 1
