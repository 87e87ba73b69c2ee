SELECT 'taxi_bronze' AS object_name, 'rows' AS label, count(*)::DOUBLE AS figure FROM bronze_trips
UNION ALL SELECT 'taxi_silver', 'rows', count(*) FROM valid_trips
UNION ALL SELECT 'taxi_quarantine', 'rows', count(*) FROM bronze_trips WHERE NOT is_valid HAVING count(*) > 0
UNION ALL
SELECT 'monthly_average_total', strftime(pickup_datetime, '%Y-%m') AS label, round(avg(total_amount) + 1e-9, 2)
FROM valid_trips
GROUP BY label
UNION ALL
SELECT 'hourly_average_passengers', strftime(pickup_datetime, '%H') AS label, round(avg(passenger_count) + 1e-9, 2)
FROM valid_trips
WHERE pickup_year = 2023 AND pickup_month = 5
GROUP BY label
