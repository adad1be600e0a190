SELECT issue_date, d AS parsed_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day,
       coalesce(CAST(year(d) AS VARCHAR) || '-' || CAST(month(d) AS VARCHAR) || '-' || CAST(day(d) AS VARCHAR), '') AS date_str,
       tickets
FROM (SELECT issue_date, {parsed_date} AS d, count(*) AS tickets FROM tickets GROUP BY issue_date)
