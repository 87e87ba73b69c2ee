SELECT vendor_id, window_start, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS failed_rows
FROM (
    SELECT *, pickup_datetime::DATE + to_hours(pickup_hour // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
    FROM bronze_trips
    WHERE pickup_datetime IS NOT NULL
)
GROUP BY ALL
HAVING row_count >= 10 AND failed_rows * 5 >= row_count
