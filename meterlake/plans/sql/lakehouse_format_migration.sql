SELECT table_format, pickup_year, pickup_month, count(*) AS bronze_rows, count(*) FILTER (is_valid) AS silver_rows,
       count(*) FILTER (NOT is_valid) AS quarantine_rows, max(pickup_datetime) AS last_pickup,
       round(avg(total_amount) FILTER (is_valid) + 1e-9, 2) AS average_total_amount
FROM (
    SELECT 'parquet' AS table_format, * FROM landed_trips WHERE source_table NOT LIKE '%07'
    UNION ALL SELECT 'orc', * FROM landed_trips
)
GROUP BY ALL
