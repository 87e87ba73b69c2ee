WITH priced AS (
    SELECT *, (vendor_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid) AS trip,
           round(total_amount * 100)::BIGINT AS cents
    FROM bronze_trips WHERE isfinite(total_amount)
),
charges AS (
    SELECT trip, pickup_year, pickup_month, count(*) AS records, sum(cents) AS booked, max(cents) AS charged
    FROM priced WHERE is_valid GROUP BY ALL
),
refunds AS (SELECT trip, max(-cents) AS largest FROM priced WHERE total_amount < 0 GROUP BY ALL),
trips AS (
    SELECT charges.*, least(coalesce(largest, 0), charged) AS refunded
    FROM charges LEFT JOIN refunds ON charges.trip IS NOT DISTINCT FROM refunds.trip
)
SELECT pickup_year, pickup_month, sum(records)::BIGINT AS record_count, count(*) AS trip_count,
       count(*) FILTER (refunded > 0) AS refunded_trips, sum(booked)::BIGINT AS booked_cents,
       sum(booked - charged)::BIGINT AS repeated_cents, sum(refunded)::BIGINT AS refunded_cents,
       booked_cents - repeated_cents - refunded_cents AS net_cents
FROM trips GROUP BY 1, 2
