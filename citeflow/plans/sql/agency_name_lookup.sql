SELECT t.issuing_agency, a.agency_name, t.tickets
FROM (SELECT issuing_agency, count(*) AS tickets FROM tickets GROUP BY issuing_agency) t
LEFT JOIN agency_codes a USING (issuing_agency)
