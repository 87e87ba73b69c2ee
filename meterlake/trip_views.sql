-- The views that the SQL definitions of the queries share: all deliveries, conformed and labelled with the six rules.
WITH landed_files AS NOT MATERIALIZED (
    SELECT *, 'yellow_tripdata_2023_05' AS source_table FROM yellow_tripdata_2023_05
    UNION ALL BY NAME SELECT *, 'yellow_tripdata_2023_06' AS source_table FROM yellow_tripdata_2023_06
    UNION ALL BY NAME SELECT *, 'yellow_tripdata_2023_07' AS source_table FROM yellow_tripdata_2023_07
),
yellow_rows AS NOT MATERIALIZED (
    SELECT *, 'raw_trips' AS source_table FROM raw_trips
    UNION ALL BY NAME SELECT * FROM landed_files
),
conformed AS NOT MATERIALIZED (
    SELECT * REPLACE (trunc(passenger_count)::INT AS passenger_count),
           vendorid::INT AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime
    FROM yellow_rows
    UNION ALL BY NAME
    SELECT 'green_tripdata_2023_05' AS source_table,
           try_cast(vendorid AS INT) AS vendor_id,
           lpep_pickup_datetime AS pickup_datetime,
           lpep_dropoff_datetime AS dropoff_datetime,
           try_cast(trunc(passenger_count) AS INT) AS passenger_count,
           total_amount,
           (vendorid NOT BETWEEN -2147483648 AND 2147483647
            OR trunc(passenger_count) NOT BETWEEN -2147483648 AND 2147483647) IS TRUE AS uncastable
    FROM green_tripdata_2023_05
),
timed AS NOT MATERIALIZED (
    SELECT *,
           year(pickup_datetime)::INT AS pickup_year,
           month(pickup_datetime)::INT AS pickup_month,
           hour(pickup_datetime)::INT AS pickup_hour,
           date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) AS seconds
    FROM conformed
),
labelled AS NOT MATERIALIZED (
    SELECT *,
           concat_ws(',',
               CASE WHEN total_amount <= 0 THEN 'invalid_total_amount' END,
               CASE WHEN passenger_count <= 0 THEN 'invalid_passenger_count' END,
               CASE WHEN pickup_datetime IS NULL THEN 'null_pickup_datetime' END,
               CASE WHEN dropoff_datetime IS NULL THEN 'null_dropoff_datetime' END,
               CASE WHEN dropoff_datetime <= pickup_datetime THEN 'invalid_trip_duration' END,
               CASE WHEN seconds > 86400 THEN 'trip_duration_too_long' END) AS dq_failures,
           dq_failures = '' AS is_valid,
           if(is_valid, 'PASS', 'FAIL') AS dq_status
    FROM timed
),
rules(rule_number, reason) AS (
    VALUES (1, 'invalid_total_amount'), (2, 'invalid_passenger_count'), (3, 'null_pickup_datetime'),
           (4, 'null_dropoff_datetime'), (5, 'invalid_trip_duration'), (6, 'trip_duration_too_long')
),
bronze_trips AS NOT MATERIALIZED (SELECT * FROM labelled WHERE source_table = 'raw_trips'),
valid_trips AS NOT MATERIALIZED (SELECT * FROM bronze_trips WHERE is_valid),
landed_trips AS NOT MATERIALIZED (SELECT * FROM labelled WHERE source_table LIKE 'yellow%'),
green_trips AS NOT MATERIALIZED (SELECT * FROM labelled WHERE source_table LIKE 'green%')
