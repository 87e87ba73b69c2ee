SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount, pickup_month, pickup_year
FROM labelled
WHERE is_valid AND source_table = if(pickup_year = 2023 AND pickup_month = 5, 'yellow_tripdata_2023_05', 'raw_trips')
