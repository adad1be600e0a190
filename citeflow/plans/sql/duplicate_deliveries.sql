SELECT summons_number, count(*) AS copies, count(DISTINCT source_file) AS files,
  count(DISTINCT (plate_id, registration_state, plate_type, issue_date, violation_code, vehicle_body_type,
                  vehicle_make, issuing_agency, violation_location, violation_time, violation_county,
                  house_number, street_name, vehicle_color, vehicle_year)) AS versions,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM tickets GROUP BY summons_number HAVING count(*) >= 2
