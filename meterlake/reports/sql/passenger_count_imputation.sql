SELECT pickup_year, pickup_month, pickup_hour, count(*) AS trip_count,
       count(*) - count(passenger_count) AS imputed_trips,
       coalesce(sum(passenger_count), 0)::BIGINT AS known_passengers, sum(estimate) AS estimated_passengers
FROM (
    SELECT *,
           coalesce(
               passenger_count,
               if(pulocationid IS NULL, NULL, avg(passenger_count) OVER (PARTITION BY pulocationid, pickup_hour)),
               avg(passenger_count) OVER (PARTITION BY pickup_hour),
               avg(passenger_count) OVER (),
               1) AS estimate
    FROM valid_trips
)
GROUP BY ALL
