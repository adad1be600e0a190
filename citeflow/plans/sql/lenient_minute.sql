CASE WHEN {lenient_ok} THEN CAST(replace(substr(violation_time, 3, 2), ' ', '') AS INTEGER) END
