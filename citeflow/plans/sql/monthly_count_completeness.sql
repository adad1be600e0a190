WITH known AS (
  SELECT CAST(year(min(issue_date)) AS INTEGER) AS year, CAST(month(min(issue_date)) AS INTEGER) AS month,
         strftime(min(loaded_at), '%Y-%m') AS load_month
  FROM parsed_tickets GROUP BY plate_id, street_name, violation_code, violation_iso_timestamp, hidden_time
), new AS (
  SELECT year, month, load_month, count(*) AS new_tickets FROM known GROUP BY ALL
)
SELECT *, CAST(sum(new_tickets) OVER (PARTITION BY year, month ORDER BY load_month) AS BIGINT) AS known_tickets,
       sum(new_tickets) OVER (PARTITION BY year, month ORDER BY load_month) / sum(new_tickets) OVER (PARTITION BY year, month) AS share_known
FROM new
