-- Deduplicated, parsed tickets.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY plate_id, street_name, violation_code, violation_iso_timestamp, hidden_time
    ORDER BY issue_date ASC NULLS LAST, violation_time ASC NULLS LAST, issuing_agency ASC NULLS LAST,
             violation_county ASC NULLS LAST, plate_type ASC NULLS LAST, vehicle_make ASC NULLS LAST) AS rn
  FROM parsed_tickets
)
SELECT plate_id, plate_type, vehicle_make, street_name, violation_code, issue_date, violation_time,
       time_24hr, violation_iso_timestamp, violation_county, issuing_agency
FROM ranked WHERE rn = 1
