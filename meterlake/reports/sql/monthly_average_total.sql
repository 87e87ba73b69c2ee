SELECT pickup_year, pickup_month, round(avg(total_amount) + 1e-9, 2) AS average_total_amount
FROM valid_trips
GROUP BY ALL
