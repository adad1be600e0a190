WITH t AS (
  SELECT plate_id, strptime(violation_iso_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS t FROM offender_tickets
  WHERE violation_iso_timestamp IS NOT NULL
), g AS (
  SELECT plate_id, t, epoch(t - lag(t) OVER (PARTITION BY plate_id ORDER BY t)) / 3600.0 AS gap FROM t
)
SELECT plate_id, count(*) AS timed_tickets, min(gap) AS min_gap_hours,
       epoch(max(t) - min(t)) / 3600.0 / (count(*) - 1) AS mean_gap_hours, max(gap) AS max_gap_hours
FROM g GROUP BY plate_id HAVING count(*) >= 2
