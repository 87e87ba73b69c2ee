SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, passenger_count, total_amount
FROM valid_trips
