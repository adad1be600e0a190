SELECT street_name, count(*) AS count FROM apply_ticket_amendments WHERE NOT is_voided
GROUP BY street_name ORDER BY count DESC, street_name NULLS FIRST
