SELECT CAST({strict_hour} AS INTEGER) AS hour_24, count(*) AS count FROM prepared_tickets GROUP BY 1 ORDER BY 1
