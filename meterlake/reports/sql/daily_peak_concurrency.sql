WITH days AS (
    SELECT service_date, count(*) AS active_trips
    FROM (
        SELECT unnest(list_distinct([pickup_datetime::DATE, (dropoff_datetime - INTERVAL 1 MICROSECOND)::DATE]))
        FROM valid_trips
    ) AS touched(service_date)
    GROUP BY ALL
),
changes AS (
    SELECT pickup_datetime AS instant, 1 AS change FROM valid_trips
    UNION ALL SELECT dropoff_datetime, -1 FROM valid_trips
    UNION ALL SELECT service_date::TIMESTAMP, 0 FROM days
),
levels AS (
    SELECT instant, instant::DATE AS service_date, (sum(sum(change)) OVER (ORDER BY instant))::BIGINT AS under_way
    FROM changes
    GROUP BY instant
)
SELECT DISTINCT ON (service_date) service_date, under_way AS peak_trips, instant AS peak_time, active_trips
FROM days JOIN levels USING (service_date)
ORDER BY under_way DESC, instant
