SELECT pickup_year, pickup_month,
       coalesce(origin.borough, 'Unknown') AS pickup_borough, coalesce(goal.borough, 'Unknown') AS dropoff_borough,
       count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY pickup_year, pickup_month) AS month_share,
       avg(total_amount) AS average_total_amount
FROM valid_trips
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones goal ON goal.locationid = dolocationid
GROUP BY pickup_year, pickup_month, pickup_borough, dropoff_borough
