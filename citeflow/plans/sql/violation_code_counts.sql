SELECT violation_code, count(*) AS tickets, count(*) / sum(count(*)) OVER () AS share
FROM prepared_tickets GROUP BY violation_code
