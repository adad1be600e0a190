SELECT o.*, c.violation_count
FROM offender_tickets o
JOIN (SELECT plate_id, count(*) AS violation_count FROM offender_tickets GROUP BY plate_id
      HAVING count(*) >= 5) c USING (plate_id)
