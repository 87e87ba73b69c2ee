SELECT * EXCLUDE (source_table),
       count(*) FILTER (source_table = 'raw_trips') AS old_count,
       count(*) FILTER (source_table = 'yellow_tripdata_2023_05') AS new_count
FROM yellow_rows
WHERE year(tpep_pickup_datetime) = 2023 AND month(tpep_pickup_datetime) = 5
GROUP BY ALL
HAVING old_count <> new_count
