WITH versions AS (
    SELECT * EXCLUDE (source_table), sum(if(source_table = 'raw_trips', -1, 1)) AS gained
    FROM yellow_rows
    WHERE source_table IN ('raw_trips', 'yellow_tripdata_2023_05')
      AND date_trunc('month', tpep_pickup_datetime) = '2023-05-01'
    GROUP BY ALL HAVING gained != 0
),
corrected AS (
    SELECT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)::VARCHAR AS trip,
           * EXCLUDE (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
    FROM versions
    QUALIFY count(*) OVER (PARTITION BY trip) = 2 AND sum(sign(gained)) OVER (PARTITION BY trip) = 0
),
cells AS (
    SELECT trip, gained, column_name, number, NULL AS text
    FROM corrected
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (trip, gained, store_and_fwd_flag))))
    UNION ALL SELECT trip, gained, 'store_and_fwd_flag', NULL, store_and_fwd_flag FROM corrected
)
SELECT column_name, count(*) AS corrected_trips,
       count(*) FILTER (was.number IS NULL AND was.text IS NULL) AS filled_trips,
       count(*) FILTER (now.number IS NULL AND now.text IS NULL) AS cleared_trips,
       sum(now.number - was.number) FILTER (isfinite(now.number - was.number)) AS net_change
FROM cells was JOIN cells now USING (trip, column_name)
WHERE was.gained < 0 AND now.gained > 0
  AND (was.number IS DISTINCT FROM now.number OR was.text IS DISTINCT FROM now.text)
GROUP BY ALL
