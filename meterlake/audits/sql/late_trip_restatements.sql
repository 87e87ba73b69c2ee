WITH arrivals(source_table, arrival) AS (
    VALUES ('raw_trips', 1), ('yellow_tripdata_2023_06', 2), ('yellow_tripdata_2023_07', 3)
),
trips AS (SELECT * FROM labelled JOIN arrivals USING (source_table) WHERE is_valid)
SELECT file.source_table, pickup_year, pickup_month,
       count(*) FILTER (trips.arrival < file.arrival) AS trips_before,
       count(*) FILTER (trips.arrival = file.arrival) AS trips_added,
       round(avg(total_amount) FILTER (trips.arrival < file.arrival) + 1e-9, 2) AS average_before,
       round(avg(total_amount) + 1e-9, 2) AS average_after,
       average_before IS DISTINCT FROM average_after AS restated
FROM arrivals file JOIN trips ON trips.arrival <= file.arrival
GROUP BY 1, 2, 3 HAVING trips_before > 0 AND trips_added > 0
