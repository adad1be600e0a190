CASE WHEN {lenient_ok} THEN
  (CASE WHEN {lenient_hour} BETWEEN 0 AND 9 THEN '0' ELSE '' END) || CAST({lenient_hour} AS VARCHAR) || ':'
  || (CASE WHEN {lenient_minute} BETWEEN 0 AND 9 THEN '0' ELSE '' END) || CAST({lenient_minute} AS VARCHAR) || ':00'
END
