SELECT d.report_date,
       coalesce(a.dau, 0) AS dau, coalesce(n.new_mid, 0) AS new_mid, g.order_amount
FROM (SELECT log_date AS report_date FROM startups UNION SELECT create_date FROM orders) d
LEFT JOIN (SELECT log_date AS report_date, count(DISTINCT mid) AS dau FROM startups GROUP BY 1) a USING (report_date)
LEFT JOIN (SELECT log_date AS report_date, count(*) AS new_mid FROM first_seen GROUP BY 1) n USING (report_date)
LEFT JOIN (SELECT create_date AS report_date, CAST(sum(total_amount) AS DECIMAL(28,2)) AS order_amount FROM orders GROUP BY 1) g USING (report_date)
