SELECT plate_id, count(*) AS violation_count FROM offender_tickets GROUP BY plate_id
