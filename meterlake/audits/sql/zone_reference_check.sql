SELECT trip_end, ends.locationid,
       CASE WHEN ends.locationid IS NULL THEN 'null_id'
            WHEN taxi_zones.locationid IS NULL THEN 'not_listed'
            ELSE 'incomplete_zone' END AS problem,
       count(*) AS row_count, min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM (
    SELECT 'pickup' AS trip_end, pulocationid AS locationid, tpep_pickup_datetime AS pickup FROM raw_trips
    UNION ALL SELECT 'dropoff', dolocationid, tpep_pickup_datetime FROM raw_trips
) AS ends
LEFT JOIN taxi_zones ON taxi_zones.locationid = ends.locationid
WHERE borough IS NULL OR zone_name IS NULL
GROUP BY ALL
