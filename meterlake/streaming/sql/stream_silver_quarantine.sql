SELECT if(is_valid, 'silver', 'quarantine') AS layer,
       vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount,
       if(is_valid, pickup_month, NULL) AS pickup_month, if(is_valid, pickup_year, NULL) AS pickup_year,
       nullif(dq_failures, '') AS dq_failures
FROM bronze_trips
