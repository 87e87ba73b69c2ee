WITH months AS (
    SELECT pickup_year, pickup_month, count(*) AS trip_count,
           coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
    FROM valid_trips
    GROUP BY ALL
)
SELECT now.*, before.revenue AS previous_revenue, now.revenue / nullif(before.revenue, 0) AS growth_factor,
       sum(now.revenue) OVER (PARTITION BY now.pickup_year ORDER BY now.pickup_month) AS year_to_date_revenue
FROM months now
LEFT JOIN months before ON before.pickup_year * 12 + before.pickup_month + 1 = now.pickup_year * 12 + now.pickup_month
