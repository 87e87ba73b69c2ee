SELECT coalesce(fleet, 'all') AS fleet, pickup_hour, count(*) AS trip_count,
       avg(passenger_count) AS average_passenger_count
FROM (SELECT split_part(source_table, '_', 1) AS fleet, * FROM labelled WHERE source_table LIKE '%2023_05') AS may
WHERE is_valid AND pickup_year = 2023 AND pickup_month = 5
GROUP BY pickup_hour, ROLLUP (may.fleet)
