WITH matches AS (
    SELECT d.id AS order_detail_id, o.id AS order_id, o.user_id, d.sku_id, u.gender AS user_gender,
           CAST(floor(date_diff('day', u.birthday, o.create_date) / 365) AS INTEGER) AS user_age,
           u.user_level, d.order_price AS sku_price, d.sku_name, o.create_date AS dt
    FROM orders o JOIN details d ON d.order_id = o.id
         AND d.arrival_ts BETWEEN o.arrival_ts - INTERVAL 300 SECOND AND o.arrival_ts + INTERVAL 300 SECOND
    LEFT JOIN latest_users u ON u.id = o.user_id
    WHERE o.create_date = DATE '2025-11-11'
),
ages AS (
    SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '<20'
                WHEN user_age < 30 THEN '20-29' ELSE '>=30' END AS name, count(*) AS value
    FROM matches GROUP BY 1
),
genders AS (SELECT coalesce(user_gender, 'unknown') AS name, count(*) AS value FROM matches GROUP BY 1),
page AS (SELECT * FROM matches ORDER BY order_detail_id LIMIT 20)
SELECT (SELECT count(*) FROM matches) AS total,
       (SELECT coalesce(list({'name': name, 'value': value} ORDER BY name), []) FROM ages) AS age_options,
       (SELECT coalesce(list({'name': name, 'value': value} ORDER BY name), []) FROM genders) AS gender_options,
       (SELECT coalesce(list(page ORDER BY order_detail_id), []) FROM page) AS detail
