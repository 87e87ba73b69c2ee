-- April is not on offer, May was there already, and June is delivered.
SELECT 4 AS file_month, 'yellow_tripdata_2023-04.parquet' AS file_name, 'missing' AS status, NULL::BIGINT AS row_count
UNION ALL SELECT 5, 'yellow_tripdata_2023-05.parquet', 'kept', count(*) FROM yellow_tripdata_2023_05
UNION ALL SELECT 6, 'yellow_tripdata_2023-06.parquet', 'landed', count(*) FROM yellow_tripdata_2023_06
