WITH t AS (
  SELECT plate_id, strptime(violation_iso_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS t,
         row_number() OVER (PARTITION BY plate_id ORDER BY violation_iso_timestamp) AS rn
  FROM repeat_offenders WHERE violation_iso_timestamp IS NOT NULL
)
SELECT p.plate_id, p.violation_count, f.t AS fifth_ticket_at, strftime(f.t, '%Y-%m') AS crossing_month
FROM (SELECT plate_id, max(violation_count) AS violation_count FROM repeat_offenders GROUP BY 1) p
LEFT JOIN (SELECT plate_id, t FROM t WHERE rn = 5) f USING (plate_id)
