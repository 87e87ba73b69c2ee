WITH facts AS (
    SELECT if(source_table = 'raw_trips', 1, 2) AS load, if(isfinite(total_amount), total_amount, 0) AS amount, *
    FROM labelled
    WHERE is_valid AND source_table IN ('raw_trips', 'yellow_tripdata_2023_06')
),
mentions(dimension, member, load, borough, trips, amount) AS (
    SELECT 'date', pickup_datetime::DATE::VARCHAR, load, NULL::VARCHAR, 1, amount FROM facts
    UNION ALL SELECT 'vendor', vendor_id::VARCHAR, load, NULL, 1, amount FROM facts
    UNION ALL SELECT 'payment', payment_type::VARCHAR, load, NULL, 1, amount FROM facts
    UNION ALL SELECT 'zone', pulocationid::VARCHAR, load, NULL, 1, amount FROM facts
    UNION ALL SELECT 'zone', dolocationid::VARCHAR, load, NULL, 0, 0 FROM facts
    UNION ALL SELECT 'zone', locationid::VARCHAR, 1, borough, 0, 0 FROM taxi_zones
)
SELECT dimension, member, min(load) AS first_load, max(borough) AS borough, sum(trips)::BIGINT AS trip_count,
       sum(amount) AS revenue
FROM mentions
GROUP BY ALL
