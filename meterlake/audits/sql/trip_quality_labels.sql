SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount,
       if(is_valid, [], string_split(dq_failures, ',')) AS dq_failures, dq_status
FROM bronze_trips
