SELECT b.n AS rows_before, a.n AS rows_after, b.n - a.n AS rows_dropped
FROM (SELECT count(*) AS n FROM tickets) b, (SELECT count(*) AS n FROM prepared_tickets) a
