SELECT reasons AS dq_failures, if(reasons = '', 'PASS', 'FAIL') AS dq_status,
       is_valid AND reasons <> '' AS newly_failed, count(*) AS row_count
FROM (
    SELECT is_valid,
           concat_ws(',',
               nullif(dq_failures, ''),
               CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 'missing_total_amount' END,
               CASE WHEN passenger_count IS NULL THEN 'missing_passenger_count' END,
               CASE WHEN pickup_year <> 2023 OR pickup_month > 5 THEN 'pickup_out_of_period' END) AS reasons
    FROM bronze_trips
)
GROUP BY ALL
