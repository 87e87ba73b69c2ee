SELECT pickup_hour, round(avg(passenger_count) + 1e-9, 2) AS average_passenger_count
FROM valid_trips
WHERE pickup_year = 2023 AND pickup_month = 5
GROUP BY ALL
