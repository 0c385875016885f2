-- Accounts per SKU that clicked, then put in the cart, then ordered.
WITH clicks AS (
    SELECT itemid AS sku_id, uid, min(received_ts) AS first_click FROM events
    WHERE evid = 'clickItem' AND uid IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL
),
carts AS (SELECT DISTINCT c.sku_id, c.uid FROM clicks c JOIN events e
          ON e.itemid = c.sku_id AND e.uid = c.uid AND e.evid = 'addCart' AND e.received_ts > c.first_click),
bought AS (SELECT d.sku_id, o.user_id AS uid, o.create_time FROM orders o JOIN details d ON o.id = d.order_id
           WHERE d.sku_id IS NOT NULL AND o.user_id IS NOT NULL),
bought_later AS (SELECT DISTINCT c.sku_id, c.uid FROM clicks c JOIN bought b
                 ON b.sku_id = c.sku_id AND b.uid = c.uid AND b.create_time > c.first_click),
skus AS (SELECT sku_id FROM clicks UNION SELECT sku_id FROM bought),
counts AS (
    SELECT sku_id, coalesce(k.n, 0) AS clicked, coalesce(c.n, 0) AS carted, coalesce(l.n, 0) AS ordered, coalesce(b.n, 0) AS buyers
    FROM skus
    LEFT JOIN (SELECT sku_id, count(*) AS n FROM clicks GROUP BY 1) k USING (sku_id)
    LEFT JOIN (SELECT sku_id, count(*) AS n FROM carts GROUP BY 1) c USING (sku_id)
    LEFT JOIN (SELECT sku_id, count(*) AS n FROM bought_later GROUP BY 1) l USING (sku_id)
    LEFT JOIN (SELECT sku_id, count(DISTINCT uid) AS n FROM bought GROUP BY 1) b USING (sku_id)
)
SELECT *, CASE WHEN clicked > 0 THEN ordered / clicked END AS conversion FROM counts
