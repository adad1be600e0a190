CASE WHEN NOT coalesce(regexp_full_match(violation_time, '[0-9]{4}[APap]'), false) THEN -1
     ELSE (SELECT CASE WHEN x > 23 THEN -1 ELSE x END FROM (SELECT
            CASE WHEN substr(violation_time, 5, 1) = 'P' AND CAST(substr(violation_time, 1, 2) AS INTEGER) < 12
                 THEN CAST(substr(violation_time, 1, 2) AS INTEGER) + 12
                 WHEN substr(violation_time, 5, 1) = 'A' AND CAST(substr(violation_time, 1, 2) AS INTEGER) = 12 THEN 0
                 ELSE CAST(substr(violation_time, 1, 2) AS INTEGER) END AS x)) END
