WITH repaired AS (
    SELECT vendor_id,
           if(t.dropoff_datetime < t.pickup_datetime, t.dropoff_datetime, t.pickup_datetime) AS pickup_datetime,
           if(t.dropoff_datetime < t.pickup_datetime, t.pickup_datetime, t.dropoff_datetime) AS dropoff_datetime,
           CASE WHEN passenger_count > 0 THEN passenger_count END AS passenger_count,
           total_amount, dq_failures AS old_failures, abs(seconds) AS seconds
    FROM bronze_trips t
    WHERE NOT is_valid
)
SELECT * EXCLUDE (seconds),
       concat_ws(',',
           CASE WHEN total_amount <= 0 THEN 'invalid_total_amount' END,
           CASE WHEN pickup_datetime IS NULL THEN 'null_pickup_datetime' END,
           CASE WHEN dropoff_datetime IS NULL THEN 'null_dropoff_datetime' END,
           CASE WHEN dropoff_datetime = pickup_datetime THEN 'invalid_trip_duration' END,
           CASE WHEN seconds > 86400 THEN 'trip_duration_too_long' END) AS dq_failures,
       if(dq_failures = '', 'PASS', 'FAIL') AS dq_status
FROM repaired
