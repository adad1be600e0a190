SELECT strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS rows, count(delay) AS dated_rows,
       count(*) FILTER (WHERE delay > 30) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT loaded_at, datediff('day', {parsed_date}, CAST(loaded_at AS DATE)) AS delay FROM tickets)
GROUP BY 1
