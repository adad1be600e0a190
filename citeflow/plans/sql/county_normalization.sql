SELECT violation_county, {county} AS county_normalized, count(*) AS tickets FROM tickets GROUP BY violation_county
