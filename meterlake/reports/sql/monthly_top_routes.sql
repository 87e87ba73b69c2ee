SELECT pickup_year, pickup_month,
       (row_number() OVER (
           PARTITION BY pickup_year, pickup_month
           ORDER BY count(*) DESC, pulocationid, dolocationid))::INT AS route_rank,
       pulocationid, dolocationid, origin.zone_name AS pickup_zone, goal.zone_name AS dropoff_zone,
       count(*) AS trip_count, avg(total_amount) AS average_total_amount
FROM valid_trips
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones goal ON goal.locationid = dolocationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pickup_year, pickup_month, pulocationid, dolocationid, pickup_zone, dropoff_zone
QUALIFY route_rank <= 10
