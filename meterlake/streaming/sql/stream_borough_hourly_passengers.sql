SELECT coalesce(borough, 'Unknown') AS borough, date_trunc('hour', pickup_datetime) AS hour_start,
       count(*) AS trip_count, avg(passenger_count) AS average_passenger_count
FROM valid_trips LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY ALL
