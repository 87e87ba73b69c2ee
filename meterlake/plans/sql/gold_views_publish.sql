SELECT 'monthly_average_total' AS view_name, strftime(pickup_datetime, '%Y-%m') AS label,
       round(avg(total_amount) + 1e-9, 2) AS average
FROM valid_trips
GROUP BY label
UNION ALL
SELECT 'hourly_average_passengers', strftime(pickup_datetime, '%H') AS label, round(avg(passenger_count) + 1e-9, 2)
FROM valid_trips
WHERE pickup_year = 2023 AND pickup_month = 5
GROUP BY label
