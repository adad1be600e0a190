SELECT {county} AS county_normalized, count(*) AS count FROM prepared_tickets GROUP BY 1
ORDER BY count DESC, county_normalized
