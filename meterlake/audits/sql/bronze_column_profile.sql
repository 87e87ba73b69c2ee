WITH per_column AS (
    SELECT struct_pack(
        row_count := count(*),
        null_count := count(*) - count(COLUMNS(*)),
        distinct_count := count(DISTINCT COLUMNS(*)),
        kind := typeof(min(COLUMNS(*))),
        smallest := min(COLUMNS(*))::VARCHAR,
        largest := max(if(COLUMNS(*)::VARCHAR IN ('nan', '-nan'), NULL, COLUMNS(*)))::VARCHAR,
        longest := max(length(COLUMNS(*)::VARCHAR))) AS '\0'
    FROM raw_trips
)
SELECT name AS column_name, row_count, null_count, distinct_count,
       CASE WHEN kind IN ('BIGINT', 'DOUBLE') THEN smallest::DOUBLE END AS min_number,
       CASE WHEN kind IN ('BIGINT', 'DOUBLE') THEN largest::DOUBLE END AS max_number,
       CASE WHEN kind = 'TIMESTAMP' THEN smallest::TIMESTAMP END AS min_time,
       CASE WHEN kind = 'TIMESTAMP' THEN largest::TIMESTAMP END AS max_time,
       CASE WHEN kind = 'VARCHAR' THEN longest::INT END AS max_length
FROM (SELECT name, unnest(value) FROM (UNPIVOT per_column ON *))
