SELECT *, (sum(trip_count) OVER span)::BIGINT AS trips_7d, sum(revenue) OVER span AS revenue_7d,
       revenue_7d / trips_7d AS average_amount_7d
FROM (
    SELECT pulocationid, pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, sum(total_amount) AS revenue
    FROM valid_trips
    WHERE isfinite(total_amount)
    GROUP BY ALL
)
WINDOW span AS (PARTITION BY pulocationid ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
