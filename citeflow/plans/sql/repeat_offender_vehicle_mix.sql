SELECT plate_type, vehicle_make, count(*) AS tickets, count(DISTINCT plate_id) AS plates
FROM repeat_offenders GROUP BY 1, 2
