SELECT * FROM (VALUES
    (1, 'dau', '每天活跃', (SELECT CAST(count(DISTINCT mid) AS DECIMAL(28,2)) FROM startups WHERE log_date = DATE '2025-11-11')),
    (2, 'new_mid', '新增设备', (SELECT CAST(count(*) AS DECIMAL(28,2)) FROM first_seen WHERE log_date = DATE '2025-11-11')),
    (3, 'order_amount', '新增交易额', (SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) FROM orders WHERE create_date = DATE '2025-11-11'))
) AS t(pos, id, name, value)
