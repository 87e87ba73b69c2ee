SELECT pickup_year, pickup_month,
       count(*) FILTER (source_table = 'raw_trips') AS rows_before,
       count(*) FILTER (source_table <> 'raw_trips') AS rows_added,
       count(*) AS rows_after,
       avg(total_amount) AS average_total_amount
FROM labelled
WHERE is_valid AND source_table IN ('raw_trips', 'yellow_tripdata_2023_06', 'yellow_tripdata_2023_07')
GROUP BY ALL
