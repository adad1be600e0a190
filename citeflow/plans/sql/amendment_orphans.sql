SELECT DISTINCT amendment_id, summons_number, amended_at, action FROM (SELECT DISTINCT * FROM ticket_amendments)
WHERE summons_number NOT IN (SELECT summons_number FROM tickets)
