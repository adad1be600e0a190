SELECT CAST(year(issue_date) AS INTEGER) AS year, CAST(month(issue_date) AS INTEGER) AS month, count(*) AS rows
FROM prepared_tickets GROUP BY 1, 2
