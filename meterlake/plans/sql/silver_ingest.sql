SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount, pickup_month, pickup_year
FROM valid_trips
