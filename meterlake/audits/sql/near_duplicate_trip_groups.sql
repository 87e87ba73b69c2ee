WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime) AS id,
           struct_pack(vendor_id, pulocationid, dolocationid) AS key
    FROM (
        SELECT vendor_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, count(*) AS copies
        FROM valid_trips
        GROUP BY ALL
    )
),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM (SELECT *, epoch_us(pickup_datetime) // 10000000 + unnest([-1, 0, 1]) AS slot FROM records) a
    JOIN records b
        ON a.key IS NOT DISTINCT FROM b.key AND a.slot = epoch_us(b.pickup_datetime) // 10000000
        AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 5000000
        AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 5000000
),
reaches(id, other) AS (SELECT a, b FROM links UNION SELECT id, b FROM reaches JOIN links ON a = other),
chains AS (
    SELECT earliest AS id, max(pickup_datetime) AS last_pickup, sum(copies)::BIGINT AS record_count
    FROM records JOIN (SELECT id, min(other) AS earliest FROM reaches GROUP BY id) USING (id)
    GROUP BY earliest
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, last_pickup, record_count
FROM records JOIN chains USING (id)
WHERE record_count > 1
