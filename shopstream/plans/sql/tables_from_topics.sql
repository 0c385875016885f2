WITH outcomes AS (
    SELECT CASE WHEN coalesce(json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'startup', false)
                THEN 'startup' ELSE 'event' END AS topic,
           CAST(timezone('UTC', received_ts) AS DATE) AS publish_date,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN seq IN (SELECT seq FROM first_launches UNION ALL SELECT seq FROM events) THEN 'stored'
                ELSE 'superseded' END AS outcome
    FROM log_checks WHERE j IS NOT NULL
    UNION ALL
    SELECT 'order', CAST(timezone('UTC', arrival_ts) AS DATE),
           CASE WHEN bad_column IS NOT NULL THEN 'rejected'
                WHEN (seq, row_index) IN (SELECT (seq, row_index) FROM orders) THEN 'stored'
                ELSE 'superseded' END
    FROM order_msgs
    UNION ALL
    SELECT 'order_detail', CAST(timezone('UTC', arrival_ts) AS DATE),
           CASE WHEN bad_column IS NOT NULL THEN 'rejected' ELSE 'stored' END
    FROM detail_msgs
    UNION ALL
    SELECT 'user', CAST(timezone('UTC', arrival_ts) AS DATE),
           CASE WHEN id IS NULL THEN 'rejected'
                WHEN (seq, row_index) IN (SELECT (seq, row_index) FROM latest_users) THEN 'stored'
                ELSE 'superseded' END
    FROM user_versions
)
SELECT topic, publish_date, count(*) AS published,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'stored') AS stored,
       count(*) FILTER (outcome = 'superseded') AS superseded
FROM outcomes GROUP BY topic, publish_date
