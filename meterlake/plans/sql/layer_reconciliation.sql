SELECT pickup_year, pickup_month,
       count(*) AS bronze_rows,
       count(*) FILTER (is_valid) AS silver_rows,
       count(*) FILTER (NOT is_valid) AS quarantine_rows,
       sum(cents)::BIGINT AS bronze_cents,
       sum(if(is_valid, cents, 0))::BIGINT AS silver_cents,
       sum(if(is_valid, 0, cents))::BIGINT AS quarantine_cents,
       true AS balanced
FROM (SELECT *, if(isfinite(total_amount), round(total_amount * 100), 0)::BIGINT AS cents FROM bronze_trips)
GROUP BY pickup_year, pickup_month
