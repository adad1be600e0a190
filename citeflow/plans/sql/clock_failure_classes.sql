SELECT CASE WHEN violation_time IS NULL THEN 'missing' WHEN NOT {lenient_ok} THEN 'unparsed'
            WHEN NOT {lenient_in_range} THEN 'out_of_range' ELSE 'in_range' END AS lenient_class,
       {strict_hour} <> -1 AS strict_valid, count(*) AS tickets
FROM tickets GROUP BY 1, 2
