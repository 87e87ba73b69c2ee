SELECT waived_rule, pickup_year, pickup_month, count(*) AS trip_count, count(*) FILTER (NOT is_valid) AS added_trips,
       avg(total_amount) AS average_total_amount
FROM (SELECT 'none' AS waived_rule UNION ALL SELECT reason FROM rules WHERE reason <> 'null_pickup_datetime')
JOIN bronze_trips ON dq_failures IN ('', waived_rule)
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
