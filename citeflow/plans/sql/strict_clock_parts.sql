SELECT violation_time,
  coalesce(regexp_full_match(violation_time, '[0-9]{4}[APap]'), false) AS is_valid,
  CASE WHEN regexp_full_match(violation_time, '[0-9]{4}[APap]') THEN CAST(substr(violation_time, 1, 2) AS INTEGER) END AS hour,
  CASE WHEN regexp_full_match(violation_time, '[0-9]{4}[APap]') THEN CAST(substr(violation_time, 3, 2) AS INTEGER) END AS minute,
  CASE WHEN regexp_full_match(violation_time, '[0-9]{4}[APap]') THEN substr(violation_time, 5, 1) END AS meridiem,
  CAST({strict_hour} AS INTEGER) AS hour_24,
  CASE WHEN {strict_hour} = -1 THEN 'Invalid'
       ELSE lpad(CAST({strict_hour} AS VARCHAR), 2, '0') || ':' || substr(violation_time, 3, 2) END AS violation_time_24,
  count(*) AS tickets
FROM tickets GROUP BY violation_time
