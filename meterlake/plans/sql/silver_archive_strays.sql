SELECT pickup_year, pickup_month, if(pickup_year = 2023 AND pickup_month <= 5, 'silver', 'archive') AS stored_in,
       count(*) AS row_count, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM valid_trips
GROUP BY ALL
