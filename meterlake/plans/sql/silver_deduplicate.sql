SELECT vendor_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, passenger_count, total_amount,
       count(*) OVER trip AS copies
FROM valid_trips
WINDOW trip AS (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)
QUALIFY row_number() OVER (trip ORDER BY total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) = 1
