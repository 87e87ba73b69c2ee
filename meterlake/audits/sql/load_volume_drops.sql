WITH writes AS (
    SELECT table_name, commit_version, commit_time,
           try_cast(operation_metrics['numOutputRows'] AS BIGINT) AS rows_written
    FROM table_history
    WHERE operation_name = 'WRITE' AND regexp_full_match(operation_metrics['numOutputRows'], '[0-9]{1,18}')
)
SELECT *, lag(commit_version) OVER history AS previous_version, lag(rows_written) OVER history AS previous_rows
FROM writes
WINDOW history AS (PARTITION BY table_name ORDER BY commit_version)
QUALIFY 2 * rows_written < previous_rows
