SELECT source_table, loaded_in_run, count(is_valid) AS row_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, sum(trip_distance) AS distance_sum
FROM (VALUES ('yellow_tripdata_2023_05', 1), ('yellow_tripdata_2023_06', 1), ('yellow_tripdata_2023_07', 2))
    AS runs(source_table, loaded_in_run)
LEFT JOIN landed_trips USING (source_table)
GROUP BY ALL
