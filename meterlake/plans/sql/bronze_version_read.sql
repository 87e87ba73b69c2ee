SELECT table_version, pickup_year, pickup_month, count(*) AS row_count, max(total_amount) AS max_total_amount
FROM (
    SELECT 0 AS table_version, * FROM bronze_trips
    UNION ALL SELECT 1, * FROM landed_trips
    UNION ALL SELECT 2, * FROM bronze_trips
)
GROUP BY ALL
