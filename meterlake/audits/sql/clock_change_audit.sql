-- Summer time in New York since 1967, leaving aside the special years 1974 and 1975.
WITH sundays AS (
    SELECT day FROM range(TIMESTAMP '1967-01-01', TIMESTAMP '2100-01-01', INTERVAL 7 DAY) AS days(day)
),
summers AS (
    SELECT year(day) AS year,
           max(day) FILTER (CASE WHEN year(day) >= 2007 THEN month(day) = 3 AND dayofmonth(day) <= 14
                                 WHEN year(day) >= 1987 THEN month(day) = 4 AND dayofmonth(day) <= 7
                                 ELSE month(day) = 4 END) + INTERVAL 2 HOUR AS skip,
           max(day) FILTER (if(year(day) >= 2007, month(day) = 11 AND dayofmonth(day) <= 7, month(day) = 10))
               + INTERVAL 2 HOUR AS fall_back
    FROM sundays GROUP BY 1
),
placed AS (
    SELECT vendor_id, pickup_datetime::DATE AS pickup_date, is_valid,
           date_trunc('hour', pickup_datetime) = p.skip OR date_trunc('hour', dropoff_datetime) = d.skip AS skipped,
           date_trunc('hour', pickup_datetime) = p.fall_back - INTERVAL 1 HOUR AS pickup_twice,
           date_trunc('hour', dropoff_datetime) = d.fall_back - INTERVAL 1 HOUR AS dropoff_twice,
           dropoff_datetime < pickup_datetime AS backwards,
           p.year = d.year AND pickup_twice AND dropoff_twice AS within_hour,
           -- A lone repeated time is taken for the occurrence that is nearer to the trip's other end.
           if(pickup_twice, backwards, pickup_datetime >= p.skip AND pickup_datetime < p.fall_back) AS summer_pickup,
           if(dropoff_twice, NOT backwards AND NOT within_hour,
              dropoff_datetime >= d.skip AND dropoff_datetime < d.fall_back) AS summer_dropoff,
           if(skipped, 0, 3600 * (summer_dropoff::INT - summer_pickup::INT)) AS excess
    FROM bronze_trips
    JOIN summers p ON p.year = year(pickup_datetime)
    JOIN summers d ON d.year = year(dropoff_datetime)
)
SELECT vendor_id, pickup_date, count(*) FILTER (skipped) AS skipped_time_rows,
       count(*) FILTER (pickup_twice OR dropoff_twice) AS ambiguous_rows,
       count(*) FILTER (excess != 0) AS spanning_rows, sum(excess)::BIGINT AS excess_seconds,
       count(*) FILTER (NOT is_valid) AS failed_rows
FROM placed WHERE skipped OR pickup_twice OR dropoff_twice OR excess != 0 GROUP BY ALL
