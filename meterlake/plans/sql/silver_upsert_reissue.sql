WITH best AS (
    SELECT source_table, struct_pack(vendor_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid) AS trip,
           struct_pack(passenger_count, total_amount) AS facts
    FROM labelled
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY source_table, trip ORDER BY total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) = 1
),
sides AS (
    SELECT trip,
           first(facts) FILTER (source_table = 'raw_trips') AS held,
           first(facts) FILTER (source_table = 'yellow_tripdata_2023_05') AS reissued
    FROM best
    WHERE source_table IN ('raw_trips', 'yellow_tripdata_2023_05')
    GROUP BY trip
)
SELECT unnest(trip), unnest(coalesce(reissued, held)),
       CASE WHEN held IS NULL THEN 'inserted'
            WHEN reissued IS NOT NULL AND reissued IS DISTINCT FROM held THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM sides
