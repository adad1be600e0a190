SELECT * FROM ticket_timeline
