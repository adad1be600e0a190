SELECT CAST(row_number() OVER (ORDER BY violation_count DESC, plate_id) AS INTEGER) AS rank, plate_id, violation_count
FROM plate_ticket_counts ORDER BY rank LIMIT 100
