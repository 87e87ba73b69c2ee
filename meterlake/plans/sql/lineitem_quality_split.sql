SELECT year(l_shipdate)::INT AS ship_year, month(l_shipdate)::INT AS ship_month, dq_failures,
       if(dq_failures = '', 'PASS', 'FAIL') AS dq_status, count(*) AS row_count, avg(l_extendedprice) AS average_price
FROM (
    SELECT *,
           concat_ws(',',
               CASE WHEN l_discount <= 0 THEN 'invalid_discount' END,
               CASE WHEN l_tax <= 0 THEN 'invalid_tax' END,
               CASE WHEN l_shipdate IS NULL THEN 'null_shipdate' END) AS dq_failures
    FROM lineitem
)
GROUP BY ALL
