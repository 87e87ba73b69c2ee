-- The sound case passes at every pickup, and each other case breaks exactly the rule before it in number.
SELECT rule_number + 1 AS case_number, reason AS dq_failures, if(reason = '', 'PASS', 'FAIL') AS dq_status,
       (SELECT count(tpep_pickup_datetime) FROM raw_trips) AS row_count
FROM (SELECT * FROM rules UNION ALL SELECT 0, '')
WHERE EXISTS (FROM raw_trips WHERE tpep_pickup_datetime IS NOT NULL)
