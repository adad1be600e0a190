SELECT CAST(row_number() OVER (ORDER BY count DESC, issuing_agency, county_normalized) AS INTEGER) AS rank,
       issuing_agency, county_normalized, count, agency_name
FROM agency_county_counts ORDER BY rank LIMIT 20
