SELECT street_name, count(*) AS count FROM prepared_tickets GROUP BY street_name
ORDER BY count DESC, street_name ASC NULLS FIRST
