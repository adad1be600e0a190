WITH parsed AS (
  SELECT *, CASE WHEN issue_date_p IS NOT NULL AND (time_24hr IS NULL OR in_range)
         THEN strftime(issue_date_p, '%Y-%m-%d') || 'T' || coalesce(time_24hr, '00:00:00') || 'Z' END AS ts,
    CASE WHEN issue_date_p IS NULL AND in_range THEN time_24hr END AS hidden_time
  FROM (SELECT *, {parsed_date} AS issue_date_p, {lenient_time} AS time_24hr, {lenient_in_range} AS in_range,
               CASE WHEN regexp_full_match(trim(violation_code), '[+-]?[0-9]+')
                    THEN TRY_CAST(trim(violation_code) AS INTEGER) END AS code
        FROM tickets)
)
SELECT plate_id, street_name, code AS violation_code, ts AS violation_iso_timestamp, hidden_time,
       count(*) AS raw_rows, count(DISTINCT summons_number) AS distinct_summons,
       count(DISTINCT vehicle_make) AS distinct_makes, count(DISTINCT violation_county) AS distinct_counties,
       count(DISTINCT issuing_agency) AS distinct_agencies, count(DISTINCT issue_date_p) AS distinct_dates
FROM parsed GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
