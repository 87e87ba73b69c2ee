WITH amounts AS (SELECT make_date(pickup_year, pickup_month, 1) AS month, total_amount FROM valid_trips),
sides AS (
    SELECT month, total_amount, 1 AS now, 0 AS before FROM amounts
    UNION ALL SELECT (month + INTERVAL 1 MONTH)::DATE, total_amount, 0, 1 FROM amounts
),
shares AS (
    SELECT *, sum(now) OVER up_to / sum(now) OVER whole - sum(before) OVER up_to / sum(before) OVER whole AS difference
    FROM sides
    WHERE isfinite(total_amount)
    WINDOW whole AS (PARTITION BY month), up_to AS (PARTITION BY month ORDER BY total_amount)
)
SELECT year(month)::INT AS pickup_year, month(month)::INT AS pickup_month, sum(now)::BIGINT AS amount_count,
       sum(before)::BIGINT AS previous_count, max(abs(difference)) AS ks_distance
FROM shares
GROUP BY ALL
HAVING amount_count > 0 AND previous_count > 0
