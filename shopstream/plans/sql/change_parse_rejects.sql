SELECT seq, row_index, table_name, bad_column AS "column", m[bad_column] AS raw_value
FROM (SELECT * FROM order_msgs UNION ALL SELECT * FROM detail_msgs)
WHERE bad_column IS NOT NULL
