SELECT layer, count(is_valid) AS row_count, sum(passenger_count)::BIGINT AS passenger_sum,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (VALUES ('bronze'), ('silver'), ('quarantine')) AS layers(layer)
LEFT JOIN (SELECT unnest(['bronze', if(is_valid, 'silver', 'quarantine')]) AS layer, * FROM landed_trips) USING (layer)
GROUP BY layer
