WITH t AS (
  SELECT *, {county} AS county_normalized, strptime(violation_iso_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS t FROM prepared_tickets
  WHERE plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE' AND violation_iso_timestamp IS NOT NULL AND time_24hr IS NOT NULL
)
SELECT a.plate_id, a.street_name, a.violation_code, a.violation_iso_timestamp, a.county_normalized,
       CAST(min(abs(date_diff('minute', a.t, b.t))) AS INTEGER) AS minutes_apart
FROM t a JOIN t b ON a.plate_id = b.plate_id AND a.county_normalized <> b.county_normalized
  AND b.t BETWEEN a.t - INTERVAL 10 MINUTE AND a.t + INTERVAL 10 MINUTE
WHERE a.county_normalized <> 'OTHER' AND b.county_normalized <> 'OTHER'
GROUP BY ALL
