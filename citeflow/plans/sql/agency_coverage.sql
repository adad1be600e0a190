SELECT g.issuing_agency, a.agency_name, g.tickets, g.counties, g.streets, g.first_date, g.last_date FROM (
  SELECT issuing_agency, count(*) AS tickets, count(DISTINCT {county}) AS counties,
         count(DISTINCT street_name) AS streets, min(issue_date) AS first_date, max(issue_date) AS last_date
  FROM prepared_tickets WHERE issuing_agency IS NOT NULL AND issue_date IS NOT NULL GROUP BY 1) g
LEFT JOIN agency_codes a USING (issuing_agency)
