WITH versions(table_version, files) AS (
    VALUES (0, 'raw_trips'), (1, '.*05'), (2, '.*0[56]'), (3, 'raw_trips'), (4, 'yellow.*')
)
SELECT table_version, count(source_table) AS rows_written, table_version >= 3 AS readable,
       if(table_version >= 3, count(source_table), NULL) AS row_count,
       if(table_version >= 3, min(tpep_pickup_datetime), NULL) AS first_pickup,
       if(table_version >= 3, max(tpep_pickup_datetime), NULL) AS last_pickup
FROM versions LEFT JOIN yellow_rows ON regexp_full_match(source_table, files)
GROUP BY table_version
