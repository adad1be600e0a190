-- Raw tickets with their dates and clocks read.
WITH parsed AS (
  SELECT plate_id, plate_type, vehicle_make, street_name,
    CASE WHEN regexp_full_match(trim(violation_code), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(violation_code) AS INTEGER) END AS violation_code,
    {parsed_date} AS issue_date,
    violation_time, violation_county, issuing_agency, loaded_at,
    {lenient_time} AS time_24hr, {lenient_in_range} AS in_range
  FROM tickets

)
SELECT *,
  CASE WHEN issue_date IS NOT NULL AND (time_24hr IS NULL OR in_range)
         THEN strftime(issue_date, '%Y-%m-%d') || 'T' || coalesce(time_24hr, '00:00:00') || 'Z' END AS violation_iso_timestamp,
    CASE WHEN issue_date IS NULL AND in_range THEN time_24hr END AS hidden_time
  FROM parsed
