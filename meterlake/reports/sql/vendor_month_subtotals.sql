SELECT CASE grouping(vendor_id, pickup_year, pickup_month)
           WHEN 0 THEN 'vendor_month' WHEN 3 THEN 'vendor' WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'total'
       END AS grain,
       vendor_id, pickup_year, pickup_month, count(*) AS trip_count, sum(passenger_count)::BIGINT AS passenger_sum,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue,
       avg(total_amount) FILTER (isfinite(total_amount)) AS average_total_amount
FROM valid_trips
GROUP BY GROUPING SETS ((vendor_id, pickup_year, pickup_month), (pickup_year, pickup_month), pickup_year, vendor_id, ())
HAVING trip_count > 0
