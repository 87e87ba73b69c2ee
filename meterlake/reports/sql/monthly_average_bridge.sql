WITH segments AS (
    SELECT date_trunc('month', pickup_datetime) AS month, ratecodeid, avg(total_amount) AS average,
           count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
    FROM valid_trips WHERE isfinite(total_amount) GROUP BY 1, 2
),
carried AS (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM segments),
paired AS (
    SELECT coalesce(now.month, was.month) AS month, coalesce(now.ratecodeid, was.ratecodeid) AS ratecodeid,
           coalesce(now.share, 0) AS trip_share, coalesce(was.share, 0) AS previous_share,
           now.average AS average_amount, was.average AS previous_average
    FROM segments now
    FULL JOIN carried was ON now.month = was.month AND now.ratecodeid IS NOT DISTINCT FROM was.ratecodeid
)
SELECT year(month)::INT AS pickup_year, month(month)::INT AS pickup_month, * EXCLUDE (month),
       (trip_share - previous_share) * list_avg([average_amount, previous_average]) AS mix_effect,
       coalesce(trip_share * average_amount, 0) - coalesce(previous_share * previous_average, 0) - mix_effect
           AS price_effect
FROM paired WHERE month IN (SELECT month FROM segments INTERSECT SELECT month FROM carried)
