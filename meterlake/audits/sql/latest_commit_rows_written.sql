WITH commits AS (
    SELECT *, CASE WHEN regexp_full_match(metric, '[0-9]{1,18}') THEN metric::BIGINT END AS rows_written
    FROM (SELECT *, operation_metrics['numOutputRows'] AS metric FROM table_history)
),
latest AS (SELECT DISTINCT ON (table_name) * FROM commits ORDER BY commit_version DESC),
last_write AS (
    SELECT DISTINCT ON (table_name) * FROM commits WHERE operation_name = 'WRITE' ORDER BY commit_version DESC
)
SELECT table_name, latest.commit_version AS latest_version, latest.operation_name AS latest_operation,
       latest.commit_time AS latest_time, latest.rows_written AS latest_rows,
       last_write.commit_version AS last_write_version, last_write.rows_written AS last_write_rows
FROM latest LEFT JOIN last_write USING (table_name)
