WITH bills AS (
    SELECT vendorid,
           if(isfinite(total_amount), round(total_amount * 100), NULL)::BIGINT - list_sum([
               if(isfinite(item), round(item * 100), 0)::BIGINT
               FOR item IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                            congestion_surcharge, airport_fee]])::BIGINT AS gap
    FROM raw_trips
)
SELECT vendorid,
       CASE sign(gap) WHEN 0 THEN 'balanced' WHEN 1 THEN 'total_higher' WHEN -1 THEN 'total_lower'
            ELSE 'no_total' END AS verdict,
       count(*) AS row_count, sum(gap)::BIGINT AS gap_cents, max(abs(gap)) AS largest_gap_cents
FROM bills
GROUP BY ALL
