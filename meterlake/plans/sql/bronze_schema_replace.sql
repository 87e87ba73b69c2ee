SELECT * EXCLUDE (source_table), source_table
FROM (
    SELECT * FROM yellow_rows WHERE source_table = 'yellow_tripdata_2023_05'
    UNION ALL BY NAME SELECT *, 'green_tripdata_2023_05' AS source_table FROM green_tripdata_2023_05
)
