SELECT pickup_year, pickup_month, pickup_hour,
       count(*) FILTER (dayname(pickup_datetime) = 'Monday') AS monday,
       count(*) FILTER (dayname(pickup_datetime) = 'Tuesday') AS tuesday,
       count(*) FILTER (dayname(pickup_datetime) = 'Wednesday') AS wednesday,
       count(*) FILTER (dayname(pickup_datetime) = 'Thursday') AS thursday,
       count(*) FILTER (dayname(pickup_datetime) = 'Friday') AS friday,
       count(*) FILTER (dayname(pickup_datetime) = 'Saturday') AS saturday,
       count(*) FILTER (dayname(pickup_datetime) = 'Sunday') AS sunday,
       avg(passenger_count) AS average_passenger_count
FROM valid_trips
GROUP BY ALL
