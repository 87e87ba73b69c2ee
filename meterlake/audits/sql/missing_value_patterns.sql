SELECT vendor_id,
       concat_ws(',',
           CASE WHEN vendorid IS NULL THEN 'vendorid' END,
           CASE WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime' END,
           CASE WHEN tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime' END,
           CASE WHEN passenger_count IS NULL THEN 'passenger_count' END,
           CASE WHEN trip_distance IS NULL THEN 'trip_distance' END,
           CASE WHEN ratecodeid IS NULL THEN 'ratecodeid' END,
           CASE WHEN store_and_fwd_flag IS NULL THEN 'store_and_fwd_flag' END,
           CASE WHEN pulocationid IS NULL THEN 'pulocationid' END,
           CASE WHEN dolocationid IS NULL THEN 'dolocationid' END,
           CASE WHEN payment_type IS NULL THEN 'payment_type' END,
           CASE WHEN fare_amount IS NULL THEN 'fare_amount' END,
           CASE WHEN extra IS NULL THEN 'extra' END,
           CASE WHEN mta_tax IS NULL THEN 'mta_tax' END,
           CASE WHEN tip_amount IS NULL THEN 'tip_amount' END,
           CASE WHEN tolls_amount IS NULL THEN 'tolls_amount' END,
           CASE WHEN improvement_surcharge IS NULL THEN 'improvement_surcharge' END,
           CASE WHEN total_amount IS NULL THEN 'total_amount' END,
           CASE WHEN congestion_surcharge IS NULL THEN 'congestion_surcharge' END,
           CASE WHEN airport_fee IS NULL THEN 'airport_fee' END) AS null_columns,
       count(*) AS row_count, count(*) FILTER (is_valid) AS valid_rows,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM bronze_trips WHERE null_columns != '' GROUP BY ALL
