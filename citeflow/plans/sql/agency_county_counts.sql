SELECT c.issuing_agency, c.county_normalized, c.count, a.agency_name FROM (
  SELECT issuing_agency, {county} AS county_normalized, count(*) AS count
  FROM prepared_tickets WHERE issuing_agency IS NOT NULL AND issue_date IS NOT NULL GROUP BY 1, 2) c
LEFT JOIN agency_codes a USING (issuing_agency)
ORDER BY c.count DESC, c.issuing_agency, c.county_normalized
