SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM (
    SELECT vendorid, lag(pickup) OVER (PARTITION BY vendorid ORDER BY pickup) AS gap_start, pickup AS gap_end
    FROM (SELECT DISTINCT vendorid, date_trunc('second', tpep_pickup_datetime) AS pickup FROM raw_trips)
    WHERE vendorid IS NOT NULL AND pickup IS NOT NULL
)
WHERE gap_seconds > 21600
