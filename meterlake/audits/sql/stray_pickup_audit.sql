SELECT *, row_count / sum(row_count) OVER (PARTITION BY source_table) AS file_share
FROM (
    SELECT source_table,
           ((pickup_year - source_table[-7:-4]::INT) * 12 + pickup_month - source_table[-2:]::INT)::INT AS month_offset,
           count(*) AS row_count, count(*) FILTER (is_valid) AS valid_rows
    FROM landed_trips
    GROUP BY ALL
)
