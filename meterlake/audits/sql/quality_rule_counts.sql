SELECT reason, rule_number, count(dq_failures) AS failed_rows,
       count(*) FILTER (dq_failures = reason) AS sole_reason_rows,
       count(dq_failures) / (SELECT nullif(count(*), 0) FROM raw_trips) AS failed_share
FROM rules
LEFT JOIN (SELECT dq_failures, unnest(string_split(dq_failures, ',')) AS reason FROM bronze_trips) USING (reason)
GROUP BY reason, rule_number
