WITH checks AS (
    SELECT vendorid, payment_type, store_and_fwd_flag, reason, reason IN string_split(dq_failures, ',') AS failed
    FROM (SELECT *, unnest((SELECT list(reason) FROM rules)) AS reason FROM bronze_trips)
),
overall AS (SELECT reason, count(*) AS all_rows, count(*) FILTER (failed) AS all_failed FROM checks GROUP BY reason),
segments AS (
    SELECT reason, vendorid, payment_type, store_and_fwd_flag,
           count(*) AS segment_rows, count(*) FILTER (failed) AS failed_rows
    FROM checks
    GROUP BY reason, CUBE (vendorid, payment_type, store_and_fwd_flag)
    HAVING grouping(vendorid, payment_type, store_and_fwd_flag) < 7
       AND (grouping(vendorid) = 1 OR vendorid IS NOT NULL)
       AND (grouping(payment_type) = 1 OR payment_type IS NOT NULL)
       AND (grouping(store_and_fwd_flag) = 1 OR store_and_fwd_flag IS NOT NULL)
)
SELECT segments.*, (failed_rows / segment_rows) / (all_failed / all_rows) AS lift
FROM segments JOIN overall USING (reason)
WHERE failed_rows >= 5 AND failed_rows::HUGEINT * all_rows >= 2::HUGEINT * segment_rows * all_failed
