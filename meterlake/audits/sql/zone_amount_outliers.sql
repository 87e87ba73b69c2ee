WITH priced AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pulocationid, round(total_amount * 100)::BIGINT AS amount_cents
    FROM valid_trips
    WHERE isfinite(total_amount)
),
zones AS (
    SELECT pulocationid, sorted[(len(sorted) + 3) // 4] AS q1_cents, sorted[(3 * len(sorted) + 3) // 4] AS q3_cents
    FROM (SELECT pulocationid, list(amount_cents ORDER BY amount_cents) AS sorted FROM priced GROUP BY ALL)
    WHERE len(sorted) >= 20
)
SELECT *
FROM priced JOIN zones USING (pulocationid)
WHERE amount_cents > q3_cents + 3 * (q3_cents - q1_cents) OR amount_cents < q1_cents - 3 * (q3_cents - q1_cents)
