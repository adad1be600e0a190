SELECT * FROM (
  SELECT violation_time,
    CASE WHEN {lenient_in_range} THEN {lenient_hour} END AS lenient_hour,
    CASE WHEN {strict_hour} <> -1 THEN {strict_hour} END AS strict_hour,
    count(*) AS tickets
  FROM tickets GROUP BY violation_time)
WHERE lenient_hour IS DISTINCT FROM strict_hour
