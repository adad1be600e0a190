SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE is_text AND value IS NOT NULL AND regexp_full_match(value, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blank_count,
       count(DISTINCT value) AS distinct_count
FROM (
  SELECT 'summons_number' AS column_name, CAST(summons_number AS VARCHAR) AS value, false AS is_text FROM tickets
  UNION ALL SELECT 'plate_id' AS column_name, CAST(plate_id AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'registration_state' AS column_name, CAST(registration_state AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'plate_type' AS column_name, CAST(plate_type AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'issue_date' AS column_name, CAST(issue_date AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'violation_code' AS column_name, CAST(violation_code AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'vehicle_body_type' AS column_name, CAST(vehicle_body_type AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'vehicle_make' AS column_name, CAST(vehicle_make AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'issuing_agency' AS column_name, CAST(issuing_agency AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'violation_location' AS column_name, CAST(violation_location AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'violation_time' AS column_name, CAST(violation_time AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'violation_county' AS column_name, CAST(violation_county AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'house_number' AS column_name, CAST(house_number AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'street_name' AS column_name, CAST(street_name AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'vehicle_color' AS column_name, CAST(vehicle_color AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'vehicle_year' AS column_name, CAST(vehicle_year AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'source_file' AS column_name, CAST(source_file AS VARCHAR) AS value, true AS is_text FROM tickets
  UNION ALL SELECT 'loaded_at' AS column_name, CAST(loaded_at AS VARCHAR) AS value, false AS is_text FROM tickets
)
GROUP BY column_name
