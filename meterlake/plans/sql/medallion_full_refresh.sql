WITH first_run AS (SELECT * FROM landed_trips WHERE source_table <> 'yellow_tripdata_2023_05'),
second_run AS (SELECT * FROM landed_trips WHERE source_table <> 'yellow_tripdata_2023_07')
SELECT layer, pickup_year, pickup_month, count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, * FROM second_run
    UNION ALL SELECT if(is_valid, 'silver', 'quarantine'), * FROM second_run
    UNION ALL
    SELECT 'quarantine', * FROM first_run WHERE NOT is_valid AND NOT EXISTS (FROM second_run WHERE NOT is_valid)
)
GROUP BY ALL
