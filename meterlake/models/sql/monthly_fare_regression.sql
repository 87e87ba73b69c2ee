-- Frisch-Waugh: the price per minute is the slope of what distance leaves unexplained of the fare and of the minutes.
WITH metered AS (
    SELECT pickup_year, pickup_month, fare_amount AS fare, trip_distance AS miles, seconds / 60 AS minutes
    FROM valid_trips
    WHERE ratecodeid = 1 AND seconds BETWEEN 60 AND 10800 AND miles > 0 AND miles <= 100 AND fare > 0 AND fare <= 500
),
beyond_distance AS (
    SELECT *, minutes - regr_slope(minutes, miles) OVER (PARTITION BY pickup_year, pickup_month) * miles AS delay
    FROM metered
),
by_minute AS (
    SELECT *, if(var_pop(delay) OVER month > 1e-12 * var_pop(minutes) OVER month AND isfinite(delay),
                 regr_slope(fare, delay) OVER month, NULL) AS per_minute
    FROM beyond_distance
    WINDOW month AS (PARTITION BY pickup_year, pickup_month)
),
fitted AS (
    SELECT *, regr_slope(fare - per_minute * minutes, miles) OVER month AS per_mile,
           regr_intercept(fare - per_minute * minutes, miles) OVER month AS base_fare
    FROM by_minute
    WINDOW month AS (PARTITION BY pickup_year, pickup_month)
)
SELECT pickup_year, pickup_month, count(*) AS trip_count, min(base_fare) AS base_fare, min(per_mile) AS per_mile,
       min(per_minute) AS per_minute,
       sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ** 2)) AS rmse
FROM fitted
GROUP BY pickup_year, pickup_month
HAVING trip_count >= 100
