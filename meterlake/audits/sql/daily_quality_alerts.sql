WITH days AS (
    SELECT pickup_datetime::DATE AS pickup_date, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS failed_rows
    FROM bronze_trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *, failed_rows / row_count AS failure_rate,
       sum(failed_rows) OVER before / sum(row_count) OVER before AS baseline_rate,
       (row_count >= 10
        AND failed_rows * sum(row_count) OVER before > 2 * row_count * sum(failed_rows) OVER before) IS TRUE AS alert
FROM days
WINDOW before AS (ORDER BY pickup_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
