SELECT violation_time, {lenient_time} AS time_24hr, count(*) AS tickets FROM tickets GROUP BY violation_time
