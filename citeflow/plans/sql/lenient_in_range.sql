coalesce({lenient_hour} BETWEEN 0 AND 23 AND {lenient_minute} BETWEEN 0 AND 59, false)
