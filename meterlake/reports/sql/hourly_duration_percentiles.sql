SELECT pickup_year, pickup_month, pickup_hour, len(sorted) AS trip_count,
       sorted[(50 * trip_count + 99) // 100] AS p50_seconds,
       sorted[(90 * trip_count + 99) // 100] AS p90_seconds,
       sorted[(99 * trip_count + 99) // 100] AS p99_seconds
FROM (
    SELECT pickup_year, pickup_month, pickup_hour, list(seconds ORDER BY seconds) AS sorted
    FROM valid_trips GROUP BY ALL
)
