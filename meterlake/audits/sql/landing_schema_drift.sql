WITH nulls AS (
    SELECT 'yellow_tripdata_2023_05' AS source_table, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM yellow_tripdata_2023_05) ON *)
    UNION ALL SELECT 'yellow_tripdata_2023_06', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM yellow_tripdata_2023_06) ON *)
    UNION ALL SELECT 'yellow_tripdata_2023_07', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM yellow_tripdata_2023_07) ON *)
    UNION ALL SELECT 'green_tripdata_2023_05', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM green_tripdata_2023_05) ON *)
),
types(sql_type, data_type, width) AS (
    VALUES ('INTEGER', 'int', 1), ('BIGINT', 'bigint', 2), ('DOUBLE', 'double', 3),
           ('VARCHAR', 'string', 0), ('TIMESTAMP', 'timestamp_ntz', 0)
),
stored AS (
    SELECT source_table, replace(lower(name), ' ', '_') AS column_name, name AS raw_name,
           c.ordinal_position::INT AS column_position, types.data_type, value AS null_count, width
    FROM nulls
    JOIN information_schema.columns c ON c.table_name = source_table AND c.column_name = name
    JOIN types ON sql_type = c.data_type
),
every_pair AS (
    SELECT column_name, arg_max(data_type, width) AS widest_type,
           unnest((SELECT list(DISTINCT source_table) FROM stored)) AS source_table
    FROM stored
    GROUP BY column_name
)
SELECT source_table, column_name, raw_name, column_position, data_type, null_count, widest_type
FROM every_pair LEFT JOIN stored USING (source_table, column_name)
