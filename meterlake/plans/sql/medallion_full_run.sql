SELECT 'rows_written' AS measure, 'bronze' AS label, count(*)::DOUBLE AS figure FROM landed_trips
UNION ALL SELECT 'rows_written', 'silver', count(*) FROM landed_trips WHERE is_valid
UNION ALL SELECT 'rows_written', 'quarantine', count(*) FROM landed_trips WHERE NOT is_valid
UNION ALL
SELECT 'average_total_amount', strftime(pickup_datetime, '%Y-%m') AS label, round(avg(total_amount) + 1e-9, 2)
FROM landed_trips
WHERE is_valid
GROUP BY label
UNION ALL
SELECT 'average_passenger_count', strftime(pickup_datetime, '%H') AS label, round(avg(passenger_count) + 1e-9, 2)
FROM landed_trips
WHERE is_valid AND pickup_year = 2023 AND pickup_month = 5
GROUP BY label
