CASE WHEN {lenient_ok} THEN
  CAST(replace(substr(violation_time, 1, 2), ' ', '') AS INTEGER)
  + CASE WHEN upper(substr(violation_time, 5, 1)) = 'P' AND CAST(replace(substr(violation_time, 1, 2), ' ', '') AS INTEGER) <> 12 THEN 12
         WHEN upper(substr(violation_time, 5, 1)) = 'A' AND CAST(replace(substr(violation_time, 1, 2), ' ', '') AS INTEGER) = 12 THEN -12
         ELSE 0 END
END
