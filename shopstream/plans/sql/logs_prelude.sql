-- Shared definitions for checking log queries in DuckDB: usable app logs, one row per seq.
WITH
log_rows AS (
    SELECT DISTINCT ON (seq) seq, value, received_ts FROM app_logs ORDER BY seq
),
log_bodies AS (
    SELECT seq, value, received_ts,
           CASE WHEN json_valid(value) THEN
               CASE WHEN json_type(CAST(value AS JSON)) = 'OBJECT' THEN CAST(value AS JSON) END
           END AS j
    FROM log_rows
),
log_checks AS (
    SELECT *,
           CASE WHEN j IS NULL THEN 'not_json'
                WHEN coalesce(json_type(j, '$.mid') = 'VARCHAR' AND json_extract_string(j, '$.mid') <> '', false) = false THEN 'no_mid'
           END AS reason
    FROM log_bodies
),
logs AS (
    SELECT seq, received_ts,
           json_extract_string(j, '$.mid') AS mid,
           NULLIF(json_extract_string(j, '$.uid'), '') AS uid,
           json_extract_string(j, '$.appid') AS appid,
           json_extract_string(j, '$.area') AS area,
           json_extract_string(j, '$.os') AS os,
           json_extract_string(j, '$.ch') AS ch,
           json_extract_string(j, '$.vs') AS vs,
           json_extract_string(j, '$.type') AS log_type,
           coalesce(json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'startup', false) AS is_startup,
           json_extract_string(j, '$.evid') AS evid,
           CAST(TRY_CAST(json_extract(j, '$.pgid') AS BIGINT) AS VARCHAR) AS pgid,
           CAST(TRY_CAST(json_extract(j, '$.npgid') AS BIGINT) AS VARCHAR) AS npgid,
           CAST(TRY_CAST(json_extract(j, '$.itemid') AS BIGINT) AS VARCHAR) AS itemid,
           epoch_us(received_ts) // 1000 AS ts,
           CAST(timezone('UTC', received_ts) AS DATE) AS log_date,
           strftime(timezone('UTC', received_ts), '%H') AS log_hour
    FROM log_checks
    WHERE reason IS NULL
),
startups AS (SELECT * FROM logs WHERE is_startup),
events AS (SELECT * FROM logs WHERE NOT is_startup),
first_launches AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY received_ts, seq) AS rn FROM startups
    ) WHERE rn = 1
),
first_seen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mid ORDER BY received_ts, seq) AS rn FROM startups
    ) WHERE rn = 1
)
