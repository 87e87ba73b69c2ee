WITH names AS (
    SELECT table_name AS source_table, list(replace(lower(column_name), ' ', '_')) AS found
    FROM information_schema.columns
    GROUP BY ALL
),
sizes AS (
    SELECT 'yellow_tripdata_2023_05' AS source_table, count(*) AS row_count FROM yellow_tripdata_2023_05
    UNION ALL SELECT 'yellow_tripdata_2023_06', count(*) FROM yellow_tripdata_2023_06
    UNION ALL SELECT 'yellow_tripdata_2023_07', count(*) FROM yellow_tripdata_2023_07
    UNION ALL SELECT 'green_tripdata_2023_05', count(*) FROM green_tripdata_2023_05
),
compared AS (
    SELECT *, (SELECT found FROM names WHERE source_table = 'raw_trips') AS expected
    FROM sizes JOIN names USING (source_table)
)
SELECT source_table,
       list_sort(found) = list_sort(expected) AS accepted,
       coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN found]), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort([n FOR n IN found IF n NOT IN expected]), ','), '') AS extra_columns,
       row_count,
       if(accepted, row_count, 0) AS rows_loaded
FROM compared
