SELECT plate_id, max(violation_count) AS violation_count, min(violation_iso_timestamp) AS first_ticket_at,
       max(violation_iso_timestamp) AS last_ticket_at,
       count(*) FILTER (WHERE violation_iso_timestamp IS NULL) AS undated_tickets,
       count(DISTINCT street_name) AS distinct_streets, count(DISTINCT violation_code) AS distinct_codes
FROM repeat_offenders GROUP BY plate_id
