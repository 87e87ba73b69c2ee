WITH audited AS (
    SELECT source_table, count(is_valid) AS row_count, count(*) FILTER (NOT is_valid) AS failed
    FROM (VALUES ('yellow_tripdata_2023_05'), ('yellow_tripdata_2023_06'), ('yellow_tripdata_2023_07')) f(source_table)
    LEFT JOIN landed_trips USING (source_table)
    GROUP BY ALL
)
SELECT source_table, row_count, failed * 10 <= row_count AS published,
       if(published, row_count - failed, 0) AS silver_rows, failed AS quarantine_rows
FROM audited
