SELECT plate_id, street_name, CAST(violation_code AS VARCHAR) AS violation_code, plate_type, vehicle_make,
       violation_iso_timestamp
FROM prepared_tickets
WHERE plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'
