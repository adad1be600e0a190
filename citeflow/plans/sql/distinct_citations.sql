-- The copy of each citation that was delivered first.
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY summons_number ORDER BY loaded_at, source_file,
    plate_id NULLS LAST, registration_state NULLS LAST, plate_type NULLS LAST, issue_date NULLS LAST,
    violation_code NULLS LAST, vehicle_body_type NULLS LAST, vehicle_make NULLS LAST, issuing_agency NULLS LAST,
    violation_location NULLS LAST, violation_time NULLS LAST, violation_county NULLS LAST,
    house_number NULLS LAST, street_name NULLS LAST, vehicle_color NULLS LAST, vehicle_year NULLS LAST) AS rn
  FROM tickets) WHERE rn = 1
