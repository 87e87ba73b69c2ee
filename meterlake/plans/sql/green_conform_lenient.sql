SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount,
       concat_ws(',', if(uncastable, 'uncastable_value', NULL), nullif(dq_failures, '')) AS dq_failures,
       if(uncastable, 'FAIL', dq_status) AS dq_status
FROM green_trips
