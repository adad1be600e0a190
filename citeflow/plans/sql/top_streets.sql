SELECT CAST(row_number() OVER (ORDER BY count DESC, street_name ASC NULLS FIRST) AS INTEGER) AS rank, street_name, count
FROM street_hotspots ORDER BY rank LIMIT 10
