WITH waits AS (
    SELECT d.dolocationid AS locationid, hour(d.dropoff_datetime)::INT AS dropoff_hour,
           date_diff('second', date_trunc('second', d.dropoff_datetime), date_trunc('second', p.next_pickup)) AS wait
    FROM valid_trips d
    ASOF LEFT JOIN (SELECT DISTINCT pulocationid AS zone, pickup_datetime AS next_pickup FROM valid_trips) p
        ON p.zone = d.dolocationid AND d.dropoff_datetime < p.next_pickup
    WHERE d.dolocationid IS NOT NULL
)
SELECT locationid, dropoff_hour, count(*) AS dropoff_count, count(wait) AS followed_count,
       list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS p50_seconds,
       list(wait ORDER BY wait)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM waits
GROUP BY locationid, dropoff_hour
