WITH priced AS (
    SELECT struct_pack(vendor_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid) AS trip, *
    FROM bronze_trips
    WHERE isfinite(total_amount)
),
refunds AS (SELECT trip, -total_amount AS amount, count(*) AS n FROM priced WHERE total_amount < 0 GROUP BY ALL),
charges AS (SELECT trip, total_amount AS amount, count(*) AS n FROM priced WHERE is_valid GROUP BY ALL)
SELECT unnest(refunds.trip), refunds.amount AS refund_amount, refunds.n AS refund_rows,
       coalesce(charges.n, 0) AS charge_rows, least(refund_rows, charge_rows) AS matched_pairs
FROM refunds LEFT JOIN charges ON refunds.trip IS NOT DISTINCT FROM charges.trip AND refunds.amount = charges.amount
