WITH trips AS (SELECT struct_pack(vendor_id, pickup_year, pickup_month) AS key, * FROM bronze_trips),
totals AS (SELECT key, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS failed_rows FROM trips GROUP BY key),
top_reasons AS (
    SELECT key, reason, count(*) AS reason_rows
    FROM (SELECT key, unnest(string_split(dq_failures, ',')) AS reason FROM trips) JOIN rules USING (reason)
    GROUP BY key, reason, rule_number
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY reason_rows DESC, rule_number) = 1
)
SELECT unnest(totals.key), row_count, failed_rows, 1 - failed_rows / row_count AS pass_rate,
       reason AS top_reason, coalesce(reason_rows, 0) AS top_reason_rows
FROM totals LEFT JOIN top_reasons ON totals.key IS NOT DISTINCT FROM top_reasons.key
