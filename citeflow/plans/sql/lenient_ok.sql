coalesce(length(violation_time) >= 5
  AND regexp_full_match(substr(violation_time, 1, 2), '[0-9]{2}|[ +-][0-9]|[0-9] ')
  AND regexp_full_match(substr(violation_time, 3, 2), '[0-9]{2}|[ +-][0-9]|[0-9] '), false)
