WITH written AS (
    SELECT table_name, max(commit_time) AS last_time FROM table_history WHERE operation_name = 'WRITE' GROUP BY ALL
),
bronze AS (
    SELECT left(table_name, -length('.taxi_bronze')) AS database_name, last_time AS source_written
    FROM written WHERE ends_with(table_name, '.taxi_bronze')
)
SELECT database_name, source_written, last_time AS target_written,
       date_diff('second', date_trunc('second', last_time), date_trunc('second', source_written)) AS seconds_behind
FROM bronze LEFT JOIN written ON table_name = database_name || '.taxi_silver'
WHERE last_time IS NULL OR last_time < source_written
