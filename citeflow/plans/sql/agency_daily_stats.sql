SELECT s.*, a.agency_name FROM (
  SELECT issuing_agency, avg(count) AS avg_tickets_per_day, min(count) AS min_tickets_per_day,
         max(count) AS max_tickets_per_day, stddev_samp(count) AS stddev_tickets_per_day,
         count(*) AS active_days
  FROM agency_daily_counts GROUP BY 1) s
LEFT JOIN agency_codes a USING (issuing_agency)
