SELECT pickup_year, pickup_month, count(*) AS trip_count, count(total_amount) AS amount_count,
       avg(total_amount) AS average_total_amount
FROM labelled
WHERE is_valid AND source_table IN (
    if(pickup_year = 2023 AND pickup_month = 5, 'yellow_tripdata_2023_05', 'raw_trips'), 'yellow_tripdata_2023_06')
GROUP BY ALL
