-- Pairs and unmatched sides; a side without partner is released by the next arrival after 300 s.
WITH
pairs AS (
    SELECT o.id AS oid, d.id AS did, o.arrival_ts AS oat, d.arrival_ts AS dat
    FROM orders o JOIN details d ON d.order_id = o.id
         AND d.arrival_ts BETWEEN o.arrival_ts - INTERVAL 300 SECOND AND o.arrival_ts + INTERVAL 300 SECOND
    WHERE o.id IS NOT NULL AND d.id IS NOT NULL
),
rows_all AS (
    SELECT oid, did, 'matched' AS match_state, least(oat, dat) AS first_ts, greatest(oat, dat) AS last_ts FROM pairs
    UNION ALL
    SELECT id, NULL, 'order_only', arrival_ts, NULL FROM orders WHERE id IS NOT NULL AND id NOT IN (SELECT oid FROM pairs)
    UNION ALL
    SELECT order_id, id, 'detail_only', arrival_ts, NULL FROM details WHERE id IS NOT NULL AND id NOT IN (SELECT did FROM pairs)
),
clock AS (SELECT DISTINCT arrival_ts AS at FROM change_entries),
released AS (
    SELECT r.*, CASE WHEN match_state = 'matched' THEN last_ts ELSE c.at END AS released_ts
    FROM rows_all r ASOF LEFT JOIN clock c ON r.first_ts + INTERVAL 300 SECOND < c.at
)
SELECT r.oid AS order_id, r.did AS order_detail_id, r.match_state, o.order_status, o.create_time, o.user_id, d.sku_id,
       d.order_price AS sku_price, d.sku_name, o.create_date AS dt, r.first_ts AS first_arrival_ts, r.released_ts,
       CAST(floor((epoch_us(r.released_ts) - epoch_us(r.first_ts)) / 1000) AS BIGINT) AS wait_ms
FROM released r
LEFT JOIN orders o ON o.id = r.oid AND r.match_state <> 'detail_only'
LEFT JOIN details d ON d.id = r.did
