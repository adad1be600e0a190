SELECT CAST(year(issue_date) AS INTEGER) AS year, CAST(month(issue_date) AS INTEGER) AS month, count(*) AS count
FROM prepared_tickets GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
